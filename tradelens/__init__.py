"""tradelens: batch and streaming analytics for semiconductor trade and supply risk on Spark.

Raw bilateral trade, company statements, subsidy awards and disruption scenarios are taken
through raw (bronze), cleaned (silver) and star-schema (gold) layers with quality gates and
column provenance.  Every operator is a plain function over DataFrames or Columns built from
Spark's own expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
