"""Current tables of revised landings: trade flows and statement lines.

A trade flow is (year, exporter, importer, product); a statement line is (ticker,
period, statement, line item).  Both land repeatedly with revised values.  The current
table keeps, per key, the latest landing and how many distinct versions were seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import SEMICONDUCTOR_HEADINGS, classify_by_prefix, code_has_prefix, six_digit_code
from tradelens.functions.money import exact_sum, positive_number, ratio, scale_value
from tradelens.operators.versions import VersionedTable
from tradelens.plans.financials import LINE_KEY
from tradelens.plans.raw import FLOW_KEY
from tradelens.schemas import STATEMENT_LINES, TRADE_FLOWS

CURRENT_FLOW_COLUMNS = ["year", "exporter_code", "importer_code", "product_code", "value_k_usd",
                        "quantity_t", "src_file", "loaded_at", "versions"]
CURRENT_LINE_COLUMNS = LINE_KEY + ["amount", "fetched_at", "fetches"]


def current_flows(distinct_rows: DataFrame) -> DataFrame:
    """Per flow, the surviving landing and the number of distinct landed rows.

    The survivor has the latest ``loaded_at``; ties go to the larger ``src_file``, then
    the larger value (NaN above every number, null below).  Input rows are distinct.
    """
    return (distinct_rows.groupBy(*FLOW_KEY)
            .agg(F.max(F.struct("loaded_at", "src_file", "v", "q")).alias("_s"),
                 F.count(F.lit(1)).alias("versions"))
            .select(F.col("t").alias("year"), F.col("i").alias("exporter_code"),
                    F.col("j").alias("importer_code"), F.col("k").alias("product_code"),
                    F.col("_s.v").alias("value_k_usd"), F.col("_s.q").alias("quantity_t"),
                    F.col("_s.src_file").alias("src_file"), F.col("_s.loaded_at").alias("loaded_at"),
                    "versions"))


def current_statement_lines(distinct_rows: DataFrame) -> DataFrame:
    """Per statement line, the amount of the latest fetch and the number of fetches."""
    return (distinct_rows.groupBy(*LINE_KEY)
            .agg(F.max(F.struct("fetched_at", "amount")).alias("_s"),
                 F.count_distinct("fetched_at").alias("fetches"))
            .select(*LINE_KEY, F.col("_s.amount").alias("amount"),
                    F.col("_s.fetched_at").alias("fetched_at"), "fetches"))


def flow_table(spark: SparkSession, root: str) -> VersionedTable:
    """The current-flows table under ``root``, partitioned by year."""
    return VersionedTable(spark, root, TRADE_FLOWS, current_flows,
                          partition="t", current_partition="year")


def statement_table(spark: SparkSession, root: str) -> VersionedTable:
    """The current statement-lines table under ``root``, partitioned by period end (a few
    dozen fiscal year ends), so a fetch rewrites only the periods it touches."""
    return VersionedTable(spark, root, STATEMENT_LINES, current_statement_lines,
                          partition="period_end", current_partition="period_end")


def read_current_flows(table: VersionedTable) -> DataFrame:
    return table.current().select(*CURRENT_FLOW_COLUMNS)


def read_current_lines(table: VersionedTable) -> DataFrame:
    return table.current().select(*CURRENT_LINE_COLUMNS)


def known_values(raw: DataFrame, as_of: str) -> DataFrame:
    """Each semiconductor flow's value in USD as known at ``as_of`` (``then``) and as known now.

    Both come from one pass: each flow keeps its latest landing and its latest one up to ``as_of``.  A value
    that silver would leave out is null.
    """
    landing = F.struct("loaded_at", "src_file", "v", "q")
    known = F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz")
    flows = (raw.where(code_has_prefix("k", list(SEMICONDUCTOR_HEADINGS))).groupBy(*FLOW_KEY)
             .agg(F.max(landing)["v"].alias("_now"), F.max(F.when(known, landing))["v"].alias("_then")))
    usd = {s: scale_value(f"_{s}", 1000.0, 2) for s in ("then", "now")}
    return flows.select(*FLOW_KEY, *[F.when(positive_number(x), x).alias(s) for s, x in usd.items()])


def diff_releases(raw: DataFrame, as_of: str) -> DataFrame:
    """Every semiconductor flow whose value differs between what was known at ``as_of`` and what is known now."""
    then, now = F.col("then"), F.col("now")
    change = F.when(then.isNull(), "added").when(now.isNull(), "removed").otherwise("changed")
    return known_values(raw, as_of).where(~then.eqNullSafe(now)).select(
        F.col("t").alias("year"), F.col("i").alias("exporter_code"), F.col("j").alias("importer_code"),
        six_digit_code("k").alias("hs6_code"), change.alias("change"), then.alias("then_usd"), now.alias("now_usd"))


def restated_exports(raw: DataFrame, as_of: str) -> DataFrame:
    """Semiconductor exports per exporter and year as known at ``as_of`` and as known now.

    An exporter without exports in a state has 0 there and no rank.
    """
    states = ["then", "now"]
    flows = known_values(raw, as_of)
    totals = flows.groupBy(F.col("t").alias("year"), F.col("i").alias("exporter_code")).agg(
        *[exact_sum(s, 2).alias(s) for s in states]).where("then IS NOT NULL OR now IS NOT NULL")
    rank = {s: F.when(F.col(s).isNotNull(), F.rank().over(
        Window.partitionBy("year").orderBy(F.col(s).desc_nulls_last())).cast("int")) for s in states}
    amount = {s: F.coalesce(F.col(s), F.lit(0)) for s in states}
    return totals.select(
        "year", "exporter_code", *[amount[s].cast("double").alias(f"{s}_usd") for s in states],
        (amount["now"] - amount["then"]).cast("double").alias("change_usd"),
        *[rank[s].alias(f"{s}_rank") for s in states])


def price_volume_split(current: DataFrame) -> DataFrame:
    """How much of a year's change in semiconductor trade is price and how much is volume.

    ``current`` has current flows.  An exporter's trade in one product is an item; items traded in
    a year and in the one before are compared by Fisher indexes, with the year before as 100.
    The indexes are null where no item can be compared.
    """
    items = (current.where(code_has_prefix("product_code", list(SEMICONDUCTOR_HEADINGS))
                           & positive_number("value_k_usd") & positive_number("quantity_t"))
             .groupBy("exporter_code", "product_code", "year")
             .agg(exact_sum("value_k_usd", 6).cast("double").alias("v1"), F.sum("quantity_t").alias("q1")))
    history = Window.partitionBy("exporter_code", "product_code").orderBy("year")
    follows = F.lag("year").over(history) == F.col("year") - 1
    pairs = items.select(
        "year", classify_by_prefix(six_digit_code("product_code")).alias("semiconductor_category"), "v1", "q1",
        F.when(follows, F.lag("v1").over(history)).alias("v0"),
        F.when(follows, F.lag("q1").over(history)).alias("q0"))
    sums = pairs.groupBy("year", "semiconductor_category").agg(
        F.count("v0").alias("matched_items"), F.sum("v0").alias("old"),
        F.sum(F.when(F.col("v0").isNotNull(), F.col("v1"))).alias("new"),
        F.sum(F.col("v1") / F.col("q1") * F.col("q0")).alias("old_at_new_prices"),
        F.sum(F.col("v0") / F.col("q0") * F.col("q1")).alias("new_at_old_prices"))
    old, new = F.col("old"), F.col("new")
    dearer, more = F.col("old_at_new_prices"), F.col("new_at_old_prices")
    return sums.select(
        "year", "semiconductor_category", "matched_items", (100 * ratio(new, old)).alias("value_index"),
        (100 * F.sqrt(ratio(dearer, old) * ratio(new, more))).alias("price_index"),
        (100 * F.sqrt(ratio(more, old) * ratio(new, dearer))).alias("volume_index"))
