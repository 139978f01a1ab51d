"""How stable supply is: concentration from year to year, lasting breaks and figures counted twice."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.codes import SEMICONDUCTOR_HEADINGS, code_has_prefix
from tradelens.functions.money import as_decimal, exact_sum, positive_number, ratio, scale_value
from tradelens.functions.years import YEAR_FLAGS, year_flag
from tradelens.plans.outlook import yearly_exports
from tradelens.plans.raw import FLOW_KEY


def supply_fragility_trend(silver: DataFrame) -> DataFrame:
    """Per year: how concentrated exports are, and how many importers and products hang on one supplier."""
    cells = silver.groupBy("year", "importer_code", "hs6_code", "exporter_code").agg(
        exact_sum("trade_value_usd", 2).alias("usd"))
    total = F.sum("usd")
    exporters = cells.groupBy("year", "exporter_code").agg(total.alias("usd"))
    of_year = Window.partitionBy("year")
    larger = F.sum("usd").over(of_year.orderBy(F.desc("usd"), "exporter_code").rowsBetween(Window.unboundedPreceding, -1))
    shares = exporters.select("year", "usd", F.sum("usd").over(of_year).alias("all"), F.coalesce(larger, F.lit(0)).alias("larger"))
    share = ratio(F.col("usd"), F.col("all"))
    sellers = shares.groupBy("year").agg(
        (10000 * F.sum(share * share)).alias("exporter_hhi"), F.max(share).alias("top_share"),
        F.count_if(F.col("larger") * 5 < F.col("all") * 4).alias("exporters_for_80"))
    pairs = cells.groupBy("year", "importer_code", "exporter_code").agg(total.alias("usd"))
    buyers = pairs.groupBy("year", "importer_code").agg(F.max("usd").alias("most"), total.alias("usd")).groupBy("year").agg(
        F.count_if(F.col("most") * 2 > F.col("usd")).alias("dependent_importers"), F.count("*").alias("importers"))
    products = cells.groupBy("year", "importer_code", "hs6_code").agg(F.count("*").alias("sources"), total.alias("usd"))
    single = products.groupBy("year").agg(ratio(F.coalesce(F.sum(F.when(F.col("sources") == 1, F.col("usd"))), F.lit(0)),
                                                total).alias("single_source_share"))
    before = Window.partitionBy(F.lit(0)).orderBy("year")  # a row for each year
    follows = F.lag("year").over(before) == F.col("year") - 1
    change = F.when(follows, F.col("exporter_hhi") - F.lag("exporter_hhi").over(before))
    return sellers.join(buyers, "year").join(single, "year").select(
        "year", "exporter_hhi", change.alias("hhi_change"), "top_share", "exporters_for_80", "dependent_importers",
        "importers", "single_source_share")


def double_counted_trade(raw: DataFrame) -> DataFrame:
    """By how much repeated rows and replaced values overstate each exporter's trade in the published fact.

    One pass adds up a flow's rows and finds the landing that survives, so the fact isn't joined to the flows.
    """
    usd = lambda v: F.when(positive_number(scale_value(v, 1000.0, 2)), as_decimal(scale_value(v, 1000.0, 2), 2))
    last = F.max(F.struct("loaded_at", "src_file", "v", "q"))["v"]
    flows = raw.where(code_has_prefix("k", list(SEMICONDUCTOR_HEADINGS))).groupBy(*FLOW_KEY).agg(
        F.sum(usd("v")).alias("fact"), last.alias("last"))
    both = flows.where("fact IS NOT NULL").withColumn("current", F.coalesce(usd("last"), F.lit(0)))
    return both.groupBy(F.col("t").alias("year"), F.col("i").alias("exporter_code")).agg(
        F.sum("fact").cast("double").alias("fact_usd"), F.sum("current").cast("double").alias("current_usd"),
        (F.sum("fact") - F.sum("current")).cast("double").alias("overstated_usd"), F.count("*").alias("flows"),
        F.count_if(F.col("fact") != F.col("current")).alias("affected_flows"))


def level_runs(values: list[float], penalty: float) -> list[tuple[int, int]]:
    """values cut into runs, as (start, end), that deviate least from their means.

    Squared deviations plus penalty for each cut are smallest; ties go to fewer runs, then to earlier cuts.
    """
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(values) + 1):
        choices = []
        for start in range(end):
            run = values[start:end]
            mean = math.fsum(run) / len(run)
            cost, runs, cuts = best[start]
            cost += math.fsum((x - mean) ** 2 for x in run) + penalty * (start > 0)
            choices.append((round(cost, 11), runs + 1, [*cuts, start]))
        best.append(min(choices))
    cuts = best[-1][2]
    return list(zip(cuts, [*cuts[1:], len(values)]))


RUNS = "exporter_code int, run_no int, first_year int, last_year int, mean_usd double"


def export_breaks(silver: DataFrame, penalty: float) -> DataFrame:
    """Spans of years in which an exporter's trade kept its level, and the flagged events that began with each."""
    def runs(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("year")
        years, usd = history["year"].tolist(), history["total_usd"].tolist()
        found = level_runs([math.log(x) for x in usd], penalty)
        return pd.DataFrame([(history["exporter_code"].iloc[0], n, years[a], years[b - 1], math.fsum(usd[a:b]) / (b - a))
                             for n, (a, b) in enumerate(found, 1)], columns=[c.split()[0] for c in RUNS.split(", ")])

    # An exporter has a row for each year.
    found = yearly_exports(silver).groupBy("exporter_code").applyInPandas(runs, RUNS)
    first = F.col("first_year")
    began = [F.when((F.col("run_no") > 1) & year_flag(first, flag) & ~year_flag(first - 1, flag), flag)
             for flag in sorted(YEAR_FLAGS)]
    return found.withColumn("events", F.array_compact(F.array(*began)))
