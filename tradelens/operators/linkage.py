"""Matching names that are spelled differently, by the rare pieces they have in common.

A name's pieces are its distinct runs of three characters.  Rare pieces weigh more, and two names are as similar as
the cosine of their weights.  Names that are similar enough share one of each other's rarest pieces, so only
names that meet at such a piece, and have enough weight left from there on, are compared; no match is missed by that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.session import shared_root

PIECE = 3
# Similarities that differ by less count as equal.
DIGITS = 12
# Bounds leave so much room for rounding.
SLACK = 1e-6


def plain_name(name: Column | str) -> Column:
    """A name in lower case with single blanks and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def name_pieces(name: Column | str) -> Column:
    """The distinct pieces of a name that has a blank before and after it."""
    padded = F.concat(F.lit(" "), name, F.lit(" "))
    starts = F.sequence(F.lit(1), F.char_length(padded) - PIECE + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.substr(padded, i, F.lit(PIECE))))


def piece_number(piece: Column | str) -> Column:
    """A piece's three code points as one number, which compares faster than text."""
    point = lambda i: F.ascii(F.substr(piece, F.lit(i), F.lit(1))).cast("bigint")
    return F.shiftleft(point(1), 42) + F.shiftleft(point(2), 21) + point(3)


def weighted_pieces(names: DataFrame) -> DataFrame:
    """Adds to each distinct name its pieces with their squared weights, the rarest first.

    A piece weighs ln(1 + N / n): n of the N names have it.  ``rest`` is the part of the name's squared
    length that the piece and all more frequent ones make up; ``length`` is all of it.  ``numbers`` has the pieces alone.
    """
    total = names.count()
    cut = names.select("name", F.explode(name_pieces("name")).alias("text"))
    weight = F.log(1 + F.lit(total) / F.col("n"))
    counts = cut.groupBy("text").agg(F.count("*").alias("n")).select(
        "text", "n", piece_number("text").alias("piece"), (weight * weight).alias("square"))
    onwards = Window.partitionBy("name").orderBy(F.desc("n"), F.desc("piece")).rowsBetween(Window.unboundedPreceding, 0)
    rated = cut.join(counts, "text").withColumn("rest", F.sum("square").over(onwards))
    pieces = F.sort_array(F.collect_list(F.struct("n", "piece", "square", "rest"))).alias("pieces")
    return names.join(rated.groupBy("name").agg(pieces), "name").withColumns({
        "length": F.col("pieces")[0]["rest"], "numbers": F.transform("pieces", lambda p: p["piece"])})


def near_pairs(wanted: DataFrame, listed: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of rated names, as columns name, matched_name and similarity, with all that reach min_similarity.

    Only pairs that the weights of their rarest common piece allow to reach it are compared in full.
    """
    # Without a common piece among these, the cosine is below min_similarity.
    rare = F.filter("pieces", lambda p: p["rest"] >= min_similarity ** 2 * F.col("length") - SLACK)
    # A few bytes of names make many pairs, so tasks must not be merged by size.
    parts = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = lambda names: names.withColumn("key", F.explode(rare)).withColumn(
        "number", F.col("key.piece")).repartition(parts, "number")
    a, b = keyed(wanted).alias("a"), keyed(listed).alias("b")
    lengths = F.sqrt(F.col("a.length") * F.col("b.length"))
    needed = min_similarity * lengths - SLACK
    # What two names share is at most what either has from their rarest common piece on, and at most that piece's
    # square for each common piece.
    shared = F.size(F.array_intersect("a.numbers", "b.numbers"))
    allowed = (F.least("a.key.rest", "b.key.rest") >= needed) & (shared * F.col("a.key.square") >= needed)
    common = F.aggregate("a.pieces", F.lit(0.0), lambda sum, p: sum + F.when(
        F.array_contains("b.numbers", p["piece"]), p["square"]).otherwise(0.0))
    return a.join(b, (F.col("a.number") == F.col("b.number")) & allowed).select(
        "a.name", F.col("b.name").alias("matched_name"), F.round(common / lengths, DIGITS).alias("similarity"))


def best_matches(names: DataFrame, min_similarity: float) -> DataFrame:
    """For each wanted name the most similar listed one, as columns name, matched_name and similarity.

    names has distinct names and the flags ``wanted`` and ``listed``.  Names without a match of at least
    min_similarity are left out; of equally similar names the first in code-point order is taken.
    """
    shared_root(names.sparkSession)  # where checkpoints go
    rated = weighted_pieces(names).checkpoint(eager=True)
    # Nothing is more similar than a name with the same pieces, so only names without one are compared.
    same = rated.where("listed").groupBy("numbers").agg(F.min("name").alias("matched_name"))
    equal = rated.where("wanted").join(same, "numbers").select("name", "matched_name", F.lit(1.0).alias("similarity"))
    others = rated.where("wanted").join(same, "numbers", "left_anti")
    first = F.min(F.struct((-F.col("similarity")).alias("less"), "matched_name")).alias("first")
    best = near_pairs(others, rated.where("listed"), min_similarity).groupBy("name").agg(first).select(
        "name", "first.matched_name", (-F.col("first.less")).alias("similarity"))
    return best.where(F.col("similarity") >= min_similarity).unionByName(equal)
