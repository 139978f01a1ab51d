"""Forward-looking views: next year's exports per exporter, and scenario exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.money import as_decimal, exact_sum, ratio
from tradelens.operators.lookup import bounded_broadcast, country_lookup
from tradelens.plans.scenarios import distinct_scenarios
from tradelens.plans.trade import top_exporters

MIN_TREND_YEARS = 3


def yearly_exports(silver: DataFrame) -> DataFrame:
    """Each exporter's semiconductor exports per year (USD, exact totals)."""
    return (silver.groupBy("exporter_code", "year")
                  .agg(exact_sum("trade_value_usd", 2).cast("double").alias("total_usd")))


def forecast_exports(yearly: DataFrame, min_trend_years: int = MIN_TREND_YEARS) -> DataFrame:
    """Next year's exports per exporter from its yearly history.

    That is the year after the last one of any exporter, so that all forecasts can be compared.

    With at least ``min_trend_years`` years the forecast extends the least-squares line
    through the yearly totals, floored at zero; with fewer it repeats the last year.
    Fitting is one aggregate per exporter over its handful of yearly totals.
    """
    fitted = yearly.groupBy("exporter_code").agg(
        F.count(F.lit(1)).alias("history_years"),
        F.max("year").alias("last_year"),
        F.max(F.struct("year", "total_usd")).alias("_last"),
        F.regr_slope("total_usd", "year").alias("trend_usd_per_year"),
        F.regr_intercept("total_usd", "year").alias("_intercept"),
    )
    # One row per exporter is left here, so a window over all of them is small.
    next_year = F.max("last_year").over(Window.partitionBy()) + 1
    trend = F.col("_intercept") + F.col("trend_usd_per_year") * next_year
    use_trend = (F.col("history_years") >= min_trend_years) & F.col("trend_usd_per_year").isNotNull()
    forecast = F.when(use_trend, F.greatest(trend, F.lit(0.0))).otherwise(F.col("_last.total_usd"))
    return fitted.select(
        "exporter_code", F.col("history_years").cast("bigint"), "last_year",
        F.col("_last.total_usd").alias("last_usd"), next_year.cast("int").alias("forecast_year"),
        forecast.alias("forecast_usd"),
        F.when(use_trend, F.col("trend_usd_per_year")).alias("trend_usd_per_year"),
        F.when(use_trend, "linear_trend").otherwise("last_value").alias("method"),
    )


def forecast_backtest(yearly: DataFrame, holdout_year: int,
                      min_trend_years: int = MIN_TREND_YEARS) -> DataFrame:
    """Forecast ``holdout_year`` from the years before it and compare with what happened.

    One row per exporter with history before and a total in the held-out year:
    forecast, actual, method and absolute percentage error.  The fit and the actual come
    from one aggregate per exporter (regression inputs are limited to earlier years), so
    the yearly totals are computed once.
    """
    earlier = F.col("year") < holdout_year
    total_before = F.when(earlier, F.col("total_usd"))
    year_before = F.when(earlier, F.col("year"))
    fitted = yearly.where(F.col("year") <= holdout_year).groupBy("exporter_code").agg(
        F.count(year_before).alias("_n"),
        F.max(F.when(earlier, F.struct("year", "total_usd"))).alias("_last"),
        F.regr_slope(total_before, year_before).alias("_slope"),
        F.regr_intercept(total_before, year_before).alias("_intercept"),
        F.sum(F.when(F.col("year") == holdout_year, F.col("total_usd"))).alias("actual_usd"),
    )
    use_trend = (F.col("_n") >= min_trend_years) & F.col("_slope").isNotNull()
    trend = F.greatest(F.col("_intercept") + F.col("_slope") * F.lit(holdout_year), F.lit(0.0))
    last_is_prior = F.col("_last.year") == holdout_year - 1
    forecast = F.when(use_trend, trend).otherwise(F.col("_last.total_usd"))
    usable = (F.col("_n") > 0) & F.col("actual_usd").isNotNull() & last_is_prior
    return fitted.where(usable).select(
        "exporter_code", forecast.alias("forecast_usd"), "actual_usd",
        F.when(use_trend, "linear_trend").otherwise("last_value").alias("method"),
        (F.lit(100.0) * F.abs(ratio(forecast - F.col("actual_usd"), F.col("actual_usd"))))
        .alias("abs_pct_error"))


def investment_vs_exports(fin: DataFrame, companies: DataFrame, silver: DataFrame,
                          countries: DataFrame) -> DataFrame:
    """Capital spending of a country's companies beside its semiconductor exports, per year.

    Companies and exporters without a country code are left out.
    """
    homes = companies.groupBy("ticker").agg(F.min("hq_country_code").alias("country_code"))
    invested = (fin.join(homes, "ticker").where(F.col("country_code").isNotNull())
                .groupBy("country_code", F.col("fiscal_year").alias("year"))
                .agg(F.count("*").alias("companies"), exact_sum("capex_b", 3).alias("_capex")))
    exported = (silver.where(F.col("exporter_code").isNotNull())
                .groupBy(F.col("exporter_code").alias("country_code"), "year")
                .agg(exact_sum("trade_value_usd", 2).alias("_exports")))
    names = bounded_broadcast(country_lookup(countries, ["country_name"]).select(
        "country_code", "country_name"), proof=countries)
    # At most one row per country and year is left to share out.
    of_year = Window.partitionBy("year")
    share = lambda c: ratio(F.col(c), F.sum(c).over(of_year))
    return (invested.join(exported, ["country_code", "year"], "full").join(names, "country_code", "left")
            .select("country_code", "year", "country_name",
                    F.coalesce("companies", F.lit(0)).cast("bigint").alias("companies"),
                    F.col("_capex").cast("double").alias("capex_b"), share("_capex").alias("capex_share"),
                    F.col("_exports").cast("double").alias("export_usd"),
                    share("_exports").alias("export_share")))


def scenario_trade_exposure(silver: DataFrame, scenarios: DataFrame, year: int | None = None) -> DataFrame:
    """Per scenario and importer: how much of the importer's chip imports in ``year``
    (default: the latest year in silver) come from that year's dominant exporter, the
    supply a disruption scenario would cut off, scaled by the scenario's spend-weighted
    foundry dependency.

    The year and its dominant exporter are single values read first.  Importer totals
    are one aggregate over that year's rows; scenarios are reduced to one factor each
    (one row per scenario code) and joined on the assessment year.
    """
    if year is None:
        year = silver.agg(F.max("year")).first()[0]
    in_year = silver.where(F.col("year") == F.lit(year))
    top = top_exporters(in_year, k=1).first()
    dominant = top["exporter_code"] if top is not None else None
    from_dominant = F.col("exporter_code") == F.lit(dominant)
    importers = in_year.groupBy("year", "importer_code").agg(
        F.max("importer_name").alias("importer_name"),
        exact_sum("trade_value_usd", 2).alias("_total"),
        F.coalesce(F.sum(F.when(from_dominant, as_decimal("trade_value_usd", 2))),
                   F.lit(0).cast("decimal(38,2)")).alias("_dom"),
    )
    spend = as_decimal("annual_chip_spend_b", 6)
    both = F.col("annual_chip_spend_b").isNotNull() & F.col("foundry_dependency_pct").isNotNull()
    factors = distinct_scenarios(scenarios).groupBy("scenario_code").agg(
        ratio(F.sum(F.when(both, spend * F.col("foundry_dependency_pct"))),
              F.sum(F.when(both, spend))).alias("weighted_dependency_pct"),
    ).withColumn("_year", F.lit(year).cast("int"))
    # One row per scenario code, a handful, so the factors are broadcast.
    joined = importers.join(F.broadcast(factors), importers["year"] == factors["_year"])
    return joined.select(
        "scenario_code", "year", "importer_code", "importer_name",
        F.lit(dominant).cast("int").alias("dominant_exporter_code"),
        F.col("_total").cast("double").alias("total_import_usd"),
        F.col("_dom").cast("double").alias("from_dominant_usd"),
        ratio(F.col("_dom"), F.col("_total")).alias("dominant_share"),
        "weighted_dependency_pct",
        (F.col("_dom").cast("double") * F.col("weighted_dependency_pct") / F.lit(100.0))
        .alias("exposed_usd"),
    )
