"""Runnable jobs.  Each takes a SparkSession and the folder holding the landed tables and
returns a DataFrame; the ones that publish tables write under the session's shared root."""
