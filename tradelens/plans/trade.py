"""Questions answered from silver trade: rankings, shares, concentration, growth and flows.

Each function takes the silver table (written or lazy) and returns a lazy plan.  Every
one aggregates first, with partial aggregation on each task, and only then ranks or
windows over the small aggregate, so a hot exporter never lands whole in one task.
Money is summed as decimals (see ``tradelens.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import SEMICONDUCTOR_HEADINGS
from tradelens.functions.money import exact_sum, ratio
from tradelens.functions.years import YEAR_FLAGS, year_flag
from tradelens.operators.lookup import bounded_broadcast, country_lookup
from tradelens.operators.ranking import ranked_shares, top_k

USD_SCALE = 2


def _usd_sum(col: str = "trade_value_usd"):
    return exact_sum(col, USD_SCALE)


def top_exporters(silver: DataFrame, k: int = 10, year: int | None = None,
                  total_name: str = "total_export_usd") -> DataFrame:
    """The ``k`` exporter codes with the largest total value, unnamed codes included.

    With ``year`` only that year counts; on a year-partitioned silver table the filter
    prunes every other year's files.  Ties go to the lower code.
    """
    rows = silver if year is None else silver.where(F.col("year") == F.lit(year))
    totals = rows.groupBy("exporter_code").agg(_usd_sum().alias("_total"))
    ranked = top_k(totals, [F.col("_total").desc(), F.col("exporter_code").asc()], k)
    return ranked.select("rank", "exporter_code", F.col("_total").cast("double").alias(total_name))


def top_named_exporters(silver: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` named exporters with the largest total; codes without a name are left out."""
    named = silver.where(F.col("exporter_name").isNotNull())
    totals = named.groupBy("exporter_name").agg(_usd_sum().alias("_total"))
    ranked = top_k(totals, [F.col("_total").desc(), F.col("exporter_name").asc()], k)
    return ranked.select("rank", "exporter_name",
                         F.col("_total").cast("double").alias("total_export_usd"))


def top_exporters_scaled(silver: DataFrame, unit: float = 1e12, digits: int = 2,
                         k: int = 10) -> DataFrame:
    """Named exporters with totals in ``unit`` rounded to ``digits``, ordered by the rounded
    figure first (as a report reader sees it), then the exact total, then the name."""
    named = silver.where(F.col("exporter_name").isNotNull())
    totals = named.groupBy("exporter_name").agg(_usd_sum().alias("_total"))
    scaled = totals.withColumn(
        "total_scaled", F.round(F.col("_total").cast("double") / F.lit(unit), digits))
    ranked = top_k(scaled, [F.col("total_scaled").desc(), F.col("_total").desc(),
                            F.col("exporter_name").asc()], k)
    return ranked.select("rank", "exporter_name", "total_scaled")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows, for a quick look; reads only as many splits as it needs."""
    return df.limit(n)


def trade_by_category(silver: DataFrame) -> DataFrame:
    """Rows and value per category and year, plus an all-years row per category."""
    # Only the sums per category and year are rolled up, not every row.
    finest = (silver.groupBy("semiconductor_category", "year")
                    .agg(F.count(F.lit(1)).alias("_rows"), _usd_sum().alias("_usd")))
    grouped = (finest.rollup("semiconductor_category", "year")
                     .agg(F.sum("_rows").alias("rows"), F.sum("_usd").alias("_total"),
                          F.grouping_id().alias("_level")))
    return (grouped.where(F.col("_level") < 3)
                   .select("semiconductor_category", "year", "rows",
                           F.col("_total").cast("double").alias("total_usd")))


def _by_role(silver: DataFrame, with_names: bool = False) -> DataFrame:
    """Each silver row once per role: (role, code[, name])."""
    cols = ["'exporter'", "exporter_code"] + (["exporter_name"] if with_names else [])
    cols += ["'importer'", "importer_code"] + (["importer_name"] if with_names else [])
    names = "role, code" + (", name" if with_names else "")
    return silver.selectExpr(f"stack(2, {', '.join(cols)}) as ({names})")


def country_presence(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Silver rows per listed country code in each role, zero for codes never seen."""
    counts = (_by_role(silver).groupBy("code")
              .agg(F.count_if(F.col("role") == "exporter").alias("as_exporter"),
                   F.count_if(F.col("role") == "importer").alias("as_importer")))
    codes = countries.select("country_code").distinct()
    joined = codes.join(counts, codes["country_code"] == counts["code"], "left")
    exp = F.coalesce(F.col("as_exporter"), F.lit(0)).cast("bigint")
    imp = F.coalesce(F.col("as_importer"), F.lit(0)).cast("bigint")
    return joined.select("country_code", exp.alias("as_exporter"), imp.alias("as_importer"),
                         ((exp > 0) | (imp > 0)).alias("present"))


def lookup_coverage(silver: DataFrame) -> DataFrame:
    """Per role: rows with and without a country name, and distinct unnamed codes."""
    return (_by_role(silver, with_names=True).groupBy("role")
            .agg(F.count("name").alias("matched"),
                 F.count_if(F.col("name").isNull()).alias("unmatched"),
                 F.count_distinct(F.when(F.col("name").isNull(), F.col("code")))
                  .alias("unmatched_codes")))


def export_concentration(silver: DataFrame) -> DataFrame:
    """Each exporter's rank, share and cumulative share of a year's exports.

    Shares come from exact totals, and the running share is the exact running total
    over the year's total, so shares add up to one and the last running share is one.
    """
    totals = silver.groupBy("year", "exporter_code").agg(_usd_sum().alias("_total"))
    return ranked_shares(totals, ["year"], "exporter_code", "_total").select(
        "year", "exporter_code", F.col("_total").cast("double").alias("total_usd"),
        "share", "rank", "cumulative_share")


def product_export_concentration(silver: DataFrame) -> DataFrame:
    """As ``export_concentration``, for every product of a year: which products hang on few
    suppliers."""
    totals = silver.groupBy("year", "hs6_code", "exporter_code").agg(_usd_sum().alias("_total"))
    return ranked_shares(totals, ["year", "hs6_code"], "exporter_code", "_total").select(
        "year", "hs6_code", "exporter_code", F.col("_total").cast("double").alias("total_usd"),
        "share", "rank", "cumulative_share")


def exporter_share_shift(silver: DataFrame) -> DataFrame:
    """Each exporter's share of a year's exports against its share the previous calendar
    year, and the change in percentage points; who gains and who loses supply.

    Shares divide exact totals; the previous year's share is null when the exporter did
    not export that year, and so is the change.
    """
    shares = export_concentration(silver).select("year", "exporter_code", "share")
    w = Window.partitionBy("exporter_code").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("share").over(w))
    both = shares.withColumn("prior_share", prior)
    return both.select("exporter_code", "year", "share", "prior_share",
                       (F.lit(100.0) * (F.col("share") - F.col("prior_share"))).alias("change_pp"))


def bilateral_flows(silver: DataFrame, countries: DataFrame, level: str = "region") -> DataFrame:
    """Flows and value from each origin to each destination per year, by ``region`` or by
    ``country`` (its trimmed name).  A missing code or a null attribute forms its own
    null group.

    Totals are combined per code pair first, so the lookup joins a few thousand pair
    rows instead of every silver row.
    """
    attribute = {"region": "region", "country": "country_name"}[level]
    pairs = (silver.groupBy("year", "exporter_code", "importer_code")
                   .agg(F.count(F.lit(1)).alias("_flows"), _usd_sum().alias("_total")))
    lookup = bounded_broadcast(country_lookup(countries, [attribute]).select("country_code", attribute),
                               proof=countries)
    origin = lookup.select(F.col("country_code").alias("_o"), F.col(attribute).alias(f"origin_{level}"))
    dest = lookup.select(F.col("country_code").alias("_d"),
                         F.col(attribute).alias(f"destination_{level}"))
    joined = (pairs.join(origin, pairs["exporter_code"] == origin["_o"], "left")
                   .join(dest, pairs["importer_code"] == dest["_d"], "left"))
    return (joined.groupBy("year", f"origin_{level}", f"destination_{level}")
                  .agg(F.sum("_flows").cast("bigint").alias("flows"),
                       F.sum("_total").cast("double").alias("total_usd")))


def bilateral_region_flows(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Flows and value from each origin region to each destination region per year."""
    return bilateral_flows(silver, countries, "region")


def trade_by_period(silver: DataFrame) -> DataFrame:
    """Mean annual value inside and outside each flagged period, over the years in silver."""
    annual = silver.groupBy("year").agg(_usd_sum().alias("_total"))
    stacked = annual.select(
        "_total",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("flag"), year_flag("year", name).alias("inside"))
            for name in YEAR_FLAGS
        ])).alias("f"),
    ).select("f.flag", "f.inside", "_total")
    inside = F.col("inside")
    outside = ~F.col("inside")
    return (stacked.groupBy("flag").agg(
        F.count_if(inside).alias("inside_years"),
        ratio(F.sum(F.when(inside, F.col("_total"))), F.count_if(inside)).alias("inside_mean_usd"),
        F.count_if(outside).alias("outside_years"),
        ratio(F.sum(F.when(outside, F.col("_total"))), F.count_if(outside)).alias("outside_mean_usd"),
    ))


def import_source_concentration(silver: DataFrame) -> DataFrame:
    """Per importer and year: sources, Herfindahl index of their shares and the top source."""
    pairs = (silver.groupBy("importer_code", "year", "exporter_code")
                   .agg(_usd_sum().alias("_x"), F.max("importer_name").alias("_name")))
    grouped = pairs.groupBy("importer_code", "year").agg(
        F.max("_name").alias("importer_name"),
        F.sum("_x").alias("_total"),
        F.count(F.lit(1)).alias("sources"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sq"),
        F.min(F.struct((-F.col("_x")).alias("neg"), F.col("exporter_code").alias("code")))
         .alias("_top"),
    )
    total = F.col("_total").cast("double")
    return grouped.select(
        "importer_code", "year", "importer_name",
        total.alias("total_usd"),
        "sources",
        (F.lit(10000.0) * F.try_divide(F.col("_sq").cast("double"), total * total)).alias("hhi"),
        F.col("_top.code").alias("top_exporter_code"),
        ratio(-F.col("_top.neg"), F.col("_total")).alias("top_share"),
    )


def exporter_yoy_growth(silver: DataFrame) -> DataFrame:
    """Each exporter's yearly total against its total of the previous calendar year."""
    totals = silver.groupBy("exporter_code", "year").agg(_usd_sum().alias("_total"))
    w = Window.partitionBy("exporter_code").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("_total").over(w))
    with_prior = totals.withColumn("_prior", prior)
    return with_prior.select(
        "exporter_code", "year",
        F.col("_total").cast("double").alias("total_usd"),
        F.col("_prior").cast("double").alias("prior_usd"),
        (F.lit(100.0) * ratio(F.col("_total") - F.col("_prior"), F.col("_prior")))
        .alias("growth_pct"),
    )


def value_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of flow values per year and category.

    Uses a mergeable quantile sketch per group; each returned value's rank is within
    ``n / accuracy`` of the exact one, and ``n`` is exact.
    """
    q = F.percentile_approx("trade_value_usd", [0.5, 0.9, 0.99], accuracy)
    return (silver.groupBy("year", "semiconductor_category")
                  .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                  .select("year", "semiconductor_category", "n",
                          F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                          F.col("_q")[2].alias("p99")))


def heavy_hitter_pairs(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` exporter-importer pairs with the largest value over all years.

    Pairs are bounded by the square of the number of countries, so exact totals with
    map-side partial aggregation are cheap; the estimates are therefore exact.
    """
    totals = (silver.groupBy("exporter_code", "importer_code")
                    .agg(_usd_sum().alias("_total")))
    ranked = top_k(totals, [F.col("_total").desc(), F.col("exporter_code").asc(),
                            F.col("importer_code").asc()], k)
    return ranked.select("rank", "exporter_code", "importer_code",
                         F.col("_total").cast("double").alias("total_est"))


SEMICONDUCTOR_CATEGORIES = tuple(SEMICONDUCTOR_HEADINGS.values())
