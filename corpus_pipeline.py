"""Turns raw documents into a training mix, in stages that each work on what the last one kept.

    python corpus_pipeline.py /path/to/tables /path/to/output
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.contamination import contamination
from tradelens.llm.corpus import corpus_table, fresh, stored
from tradelens.llm.jobs import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS, surrogate_key
from tradelens.llm.mixing import mixed
from tradelens.llm.pii import with_surrogates
from tradelens.llm.quality import quality_verdicts
from tradelens.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_verdicts(docs)
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    grouped = near_duplicates(docs)
    near, root = F.col(grouped.columns[-1]), fresh(docs, "root")
    first = grouped.where(near["first"]).select(*docs.columns, near["root"].alias(root))
    # More than one row is left only where an id repeats or is null.
    return first.dropDuplicates([root]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = contamination(docs, corpus_table(spark, base, "benchmark"))
    verdict, number = fresh(docs, "contaminated"), fresh(docs, "number")
    # Rows are numbered so that Spark can't move the filter below the verdict and work that out twice.
    judged = found.select(*docs.columns, F.col(found.columns[-1])["contaminated"].alias(verdict),
                          F.monotonically_increasing_id().alias(number))
    return judged.where(~F.col(verdict) & (F.col(number) >= 0)).select(*docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with surrogates in place of private values and n_chars brought up to date."""
    replaced = with_surrogates(docs, surrogate_key(spark))
    changed = F.col(replaced.columns[-1]) > 0
    return replaced.select(*[
        F.when(changed, F.char_length("text").cast(kind)).otherwise(F.col(c)).alias(c)
        if c == "n_chars" else F.col(c) for c, kind in docs.dtypes])


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The training mix: every document as often as the mix takes it, numbered by ``copy``."""
    weighed = mixed(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)
    copies = F.col(weighed.columns[-1])["copies"]
    return weighed.where(copies > 0).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), copies)).alias(fresh(docs, "copy")))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("private data", replace_private),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Every stage in turn over the documents in base; each stage's result is kept as a table."""
    docs = corpus_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
