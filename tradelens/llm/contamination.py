"""Benchmark decontamination by a prefix-filtered join of word windows.

A window is a run of consecutive words of a benchmark item.  A document can hold a window only
if it holds the window's rarest word, so that one word is the necessary prefix of the window's
words in order of rarity.  Documents are joined on it alone; the word's place in the window
then gives the one place where the window could lie, and only windows that fit there are
compared word by word.  Everything here is DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.corpus import fresh, lower_ascii, stored

WINDOW_WORDS = 13
# A document is contaminated if at least one in so many of its words is hit.
HIT_SHARE = 20

# Everything that is not a letter, a digit or a character outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def match_words(text: Column) -> Column:
    """Words for matching: A-Z as a-z, split at ASCII characters other than letters and digits."""
    split = F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.array_remove(split, "")


def item_windows(items: DataFrame, id_column: str, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items: window (its words, space-joined), n, and their item ids.

    An item of fewer words than a window, but not none, is one window.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (
        items.select(F.col(id_column).cast("string").alias("item"),
                     match_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, size)))
                .alias("run"))
        .groupBy(F.array_join("run", " ").alias("window"))
        .agg(F.max(F.size("run")).alias("n"), F.collect_set("item").alias("items")))


def _rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with word, its rarest by occurrences in docs, and the word's offset.

    Windows with a word that no document has are left out.
    """
    tokens = stored(windows.select("window", F.posexplode(F.split("window", " "))
                                   .alias("offset", "word")), "window-words")
    sought = stored(tokens.select("word").distinct(), "sought-words")
    counts = (docs.select(F.explode(match_words(F.col("text"))).alias("word"))
              .join(sought, "word", "left_semi").groupBy("word").agg(F.count("*").alias("seen")))
    rarest = (tokens.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word", "offset"))
                   .alias("rarest")))
    return (windows.join(rarest.where("rarest.seen > 0"), "window")
            .select("window", "n", "items", "rarest.word", "rarest.offset"))


def window_candidates(docs: DataFrame, items: DataFrame, id_column: str, item_column: str,
                      size: int = WINDOW_WORDS) -> DataFrame:
    """For each document id, the places (start, n, window, items) where a window may occur."""
    windows = stored(item_windows(items, item_column, size), "windows")
    keys = stored(_rarest_words(windows, docs), "window-keys")
    words = docs.select(F.col(id_column).alias("id"), match_words(F.col("text")).alias("words"))
    return (
        words.select("id", F.size("words").alias("n_words"), F.posexplode("words")
                     .alias("pos", "word"))
        .join(keys, "word")
        .withColumn("start", F.col("pos") - F.col("offset"))
        .where((F.col("start") >= 0) & (F.col("start") + F.col("n") <= F.col("n_words")))
        .groupBy("id").agg(F.collect_set(F.struct("start", "n", "window", "items")).alias("places")))


def contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id",
                  item_column: str = "item_id", size: int = WINDOW_WORDS) -> DataFrame:
    """docs with a struct column of what they share with items, named ``contamination``.

    A word is hit if it lies in any occurrence of a window of an item.  The struct has n_words,
    n_hit, items (ids of the items with windows in the text, as sorted strings) and
    contaminated: some word is hit, and at least one in twenty.  Null and empty texts have
    no words and hold nothing.  Documents may share an id or have none; each is judged by its
    own text.  Items without an id hit words, but aren't listed.  If docs already has
    a column of this name, the new one gets underscores behind its name; it is the last column.
    """
    places = stored(window_candidates(docs, items, id_column, item_column, size), "window-places")
    name, found, words = (fresh(docs, c) for c in ("contamination", "_places", "_words"))
    key = fresh(docs, "_place_id")
    joined = docs.join(places.select(F.col("id").alias(key), F.col("places").alias(found)),
                       F.col(id_column).eqNullSafe(F.col(key)), "left")
    tokens = joined.withColumn(words, match_words(F.col("text")))
    held = F.filter(found, lambda p: F.array_join(F.slice(words, p["start"] + 1, p["n"]), " ")
                    == p["window"])
    exact = tokens.withColumn(found, F.coalesce(held, F.expr(f"slice({found}, 1, 0)")))
    hit = F.size(F.array_distinct(F.flatten(F.transform(
        found, lambda p: F.sequence(p["start"], p["start"] + p["n"] - 1)))))
    hits = F.when(F.size(found) > 0, hit).otherwise(0).cast("long")
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda p: p["items"]))))
    n = F.size(words).cast("long")
    return exact.select(*docs.columns, F.struct(
        n.alias("n_words"), hits.alias("n_hit"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("items"),
        ((hits > 0) & (HIT_SHARE * hits >= n)).alias("contaminated")).alias(name))
