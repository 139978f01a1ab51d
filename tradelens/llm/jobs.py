"""Corpus jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.contamination import contamination
from tradelens.llm.corpus import corpus_table
from tradelens.llm.mixing import mixed
from tradelens.llm.neighbours import nearest_neighbours
from tradelens.llm.pii import with_surrogates
from tradelens.llm.quality import quality_verdicts
from tradelens.llm.repeats import without_repeats
from tradelens.llm.simhash import near_duplicates
from tradelens.llm.tokens import token_count
from tradelens.llm.toxicity import toxicity

# The session setting that holds the secret key of surrogates, and the key used without one.
# Surrogates made without an own key can be traced by anyone who reads this file.
SURROGATE_KEY_SETTING = "tradelens.llm.surrogate.key"
PUBLIC_KEY = "not secret"

# Weights of sources in their order, words taken as a share of all, and repetitions at most.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
# Tokens that a training sequence holds.
TOKEN_LIMIT = 512

# One embedding in so many is searched for.
QUERY_STEP = 50


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, None) or PUBLIC_KEY


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    return quality_verdicts(corpus_table(spark, base, "documents"), ["doc_id"]).select(
        "doc_id", "quality.*")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """What every document shares with benchmark items, and whether that contaminates it."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    found = contamination(docs, corpus_table(spark, base, "benchmark"))
    items = F.col("contamination.items")
    return found.select(
        "doc_id", "contamination.n_words", "contamination.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contamination.contaminated")


def private_data_replaced(spark: SparkSession, base: str) -> DataFrame:
    """Every document with private values replaced by surrogates, and their number."""
    return with_surrogates(corpus_table(spark, base, "documents"), surrogate_key(spark))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text", "source")
    return mixed(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "source", "mix.copies")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(corpus_table(spark, base, "documents"), keep=["doc_id"]).select(
        "doc_id", "near.fingerprint", "near.component_id")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document; the folder TOKENIZER_DIR holds the tokenizer."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = corpus_table(spark, base, "documents")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = corpus_table(spark, base, "labels").select("doc_id", "toxic")
    scored = toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def texts_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What every document loses to passages that the corpus has more than once."""
    left = without_repeats(corpus_table(spark, base, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats.spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return left.select("doc_id", "repeats.n_bytes", removed.alias("n_removed"),
                       F.size("repeats.spans").cast("long").alias("n_spans"), "repeats.kept_sha256")


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(corpus_table(spark, base, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
