"""Dimension lookups joined onto large fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast to every task only while it stays under this many rows.
BROADCAST_ROW_LIMIT = 100_000
# Bounds up to this many rows are checked by fetching one-column rows to the driver.
TAKE_CHECK_LIMIT = 100_000


def fits_in_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check fetches at most ``max_rows + 1`` one-column rows, reading partitions only
    until it has them, so it stays cheap whatever the table's size, and it proves the
    bound rather than trusting a size estimate.
    """
    probe = df.select(F.lit(1).alias("_"))
    if max_rows > TAKE_CHECK_LIMIT:
        # Larger bounds are counted on the executors instead of fetched.
        return probe.limit(max_rows + 1).count() <= max_rows
    return len(probe.take(max_rows + 1)) <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      proof: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast when its size is proven small; otherwise left to a
    shuffled join (AQE may still broadcast it once real sizes are known).

    ``proof`` is a table with at least as many rows as ``df`` (the table ``df`` was
    projected or aggregated from).  Counting it proves the bound without running the
    aggregate, which would cost a shuffle.
    """
    return F.broadcast(df) if fits_in_broadcast(proof if proof is not None else df, max_rows) else df


# Keys up to this many are written into a filter, which prunes partitions and files.
LISTED_KEYS = 1_000


def rows_with_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys``, one column of distinct values.

    A short list of keys becomes a filter on their values; a longer one is joined.
    """
    name = keys.columns[0]
    listed = [r[0] for r in keys.limit(LISTED_KEYS + 1).collect()]
    if len(listed) <= LISTED_KEYS:
        return df.where(F.col(column).isin(listed))
    renamed = keys.select(F.col(name).alias("_wanted"))
    return df.join(renamed, df[column] == renamed["_wanted"], "left_semi")


def first_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``order`` (nulls first), ties by all columns.

    Done with a ``min`` over a struct, which aggregates partially on each task before
    the shuffle instead of sorting whole key groups.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_row")
    return (df.groupBy(key).agg(packed)
              .select(key, *[F.col(f"_row.{c}").alias(c) for c in list(order) + rest])
              .select(*df.columns))


# Country attributes in the order that breaks ties between rows of one code.
COUNTRY_ATTRIBUTES = ["country_name", "iso3", "region", "is_key_player"]


def country_lookup(countries: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per country code, names trimmed.

    A code listed twice keeps the row whose trimmed name is smallest by code point (then
    the smaller iso3), so joining the lookup never multiplies fact rows.  ``columns``
    names the attributes a caller needs; only those, plus the name and iso3 that decide
    ties, are read.
    """
    wanted = set(COUNTRY_ATTRIBUTES if columns is None else columns) | {"country_name", "iso3"}
    keep = [c for c in COUNTRY_ATTRIBUTES if c in wanted]
    trimmed = (countries.select("country_code", *keep)
                        .withColumn("country_name", F.trim("country_name")))
    return first_per_key(trimmed, "country_code", ["country_name"])


def enrich_roles(fact: DataFrame, lookup: DataFrame, key: str,
                 roles: Mapping[str, str], columns: Mapping[str, str],
                 max_rows: int = BROADCAST_ROW_LIMIT, proof: DataFrame | None = None) -> DataFrame:
    """Left-join one lookup once per role.

    ``roles`` maps a role prefix to the fact column holding its code, e.g.
    ``{"exporter": "exporter_code"}``; ``columns`` maps lookup columns to output
    suffixes, e.g. ``{"country_name": "name"}`` gives ``exporter_name``.  Unmatched
    codes keep null values.  Only the roles asked for are joined.  ``proof`` bounds the
    lookup's size as in ``bounded_broadcast``.
    """
    small = bounded_broadcast(lookup.select(key, *columns), max_rows, proof)
    out = fact
    for role, code_col in roles.items():
        renamed = small.select(
            F.col(key).alias(f"_{role}_key"),
            *[F.col(src).alias(f"{role}_{suffix}") for src, suffix in columns.items()],
        )
        out = (out.join(renamed, out[code_col] == renamed[f"_{role}_key"], "left")
                  .drop(f"_{role}_key"))
    return out
