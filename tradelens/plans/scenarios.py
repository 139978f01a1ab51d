"""Disruption scenarios: inventory walls, the long scenario matrix and scenario impact.

A scenario row describes one industry under one disruption.  Its stored out-of-stock
flags were authored by hand; the rule they should follow is "yes when inventory days
are below the horizon".  Stored flags are reported as they are, never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.money import as_decimal, ratio
from tradelens.functions.text import clean_lower, normalise_flag
from tradelens.plans.awards import first_broken_rule

HORIZONS = (30, 60, 90, 180)
SCENARIO_KEY = ["scenario_code", "industry"]
ACTIVE_VALUES = ("yes", "no", "partial")
PCT_COLUMNS = ("foundry_dependency_pct", "materials_dependency_pct", "domestic_coverage_pct_2030")
SPEND_SCALE = 6
# Free text that no report reads, but the stored table keeps.
SCENARIO_NOTES = ["current_status_of_scenario", "key_chips_affected", "real_world_precedent"]
NUMERIC_COLUMNS = ["foundry_dependency_pct", "materials_dependency_pct", "typical_inventory_days"]

LISTING_COLUMNS = [*SCENARIO_KEY, "foundry_dependency_pct", "typical_inventory_days", "hits_wall_60day",
                   "hits_wall_90day", "domestic_coverage_pct_2030", "scenario_already_active"]


def stored_flag_column(horizon: int) -> str:
    return f"hits_wall_{horizon}day"


def wall_flag(days: Column, horizon: int) -> Column:
    """'yes' when inventory runs out before the horizon, 'no' when it lasts, null if unknown."""
    return F.when(days < horizon, "yes").when(days >= horizon, "no")


def distinct_scenarios(scenarios: DataFrame) -> DataFrame:
    """One row per scenario and industry (rows sharing the key are copies)."""
    return scenarios.dropDuplicates(SCENARIO_KEY)


def inventory_wall_flags(scenarios: DataFrame, horizons=HORIZONS) -> DataFrame:
    days = F.col("typical_inventory_days")
    return distinct_scenarios(scenarios).select(
        *SCENARIO_KEY, "typical_inventory_days",
        *[wall_flag(days, h).alias(f"wall_{h}") for h in horizons])


def scenario_matrix(scenarios: DataFrame, horizons=HORIZONS) -> DataFrame:
    """One row per scenario, industry and horizon with the stored and the derived flag."""
    days = F.col("typical_inventory_days")
    entries = F.array(*[
        F.struct(F.lit(h).alias("horizon_days"),
                 clean_lower(F.col(stored_flag_column(h))).alias("stored_flag"),
                 wall_flag(days, h).alias("derived_flag"))
        for h in horizons])
    long = (distinct_scenarios(scenarios)
            .select(*SCENARIO_KEY, F.explode(entries).alias("e"))
            .select(*SCENARIO_KEY, "e.horizon_days", "e.stored_flag", "e.derived_flag"))
    stored, derived = F.col("stored_flag"), F.col("derived_flag")
    agrees = F.when(stored.isNotNull() & derived.isNotNull(), stored == derived)
    return long.withColumn("agrees", agrees)


def scenario_listing(scenarios: DataFrame) -> DataFrame:
    """The scenario panel: eight columns of every row, as they are stored."""
    return scenarios.select(*LISTING_COLUMNS)


def _weighted(value: str) -> tuple[Column, Column]:
    spend = as_decimal("annual_chip_spend_b", SPEND_SCALE)
    both = F.col("annual_chip_spend_b").isNotNull() & F.col(value).isNotNull()
    return (F.sum(F.when(both, spend * F.col(value).cast("decimal(10,0)"))),
            F.sum(F.when(both, spend)))


def scenario_impact(scenarios: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Per scenario: GDP impact, industries out of stock per horizon, and spend-weighted
    foundry dependency and domestic coverage.  Spend is weighed within a scenario only."""
    dep_num, dep_den = _weighted("foundry_dependency_pct")
    cov_num, cov_den = _weighted("domestic_coverage_pct_2030")
    return distinct_scenarios(scenarios).groupBy("scenario_code").agg(
        F.count(F.lit(1)).alias("industries"),
        F.sum(as_decimal("gdp_impact_b_if_prolonged", SPEND_SCALE))
         .cast("double").alias("gdp_impact_b"),
        *[F.count_if(clean_lower(F.col(stored_flag_column(h))) == "yes").alias(f"out_{h}")
          for h in horizons],
        ratio(dep_num, dep_den).alias("weighted_dependency_pct"),
        ratio(cov_num, cov_den).alias("weighted_coverage_pct"),
    )


def _outside(c: str, low: int, high: int) -> Column:
    return (F.col(c) < low) | (F.col(c) > high)


def scenario_rules() -> list[tuple[str, Column]]:
    """Rules a scenario row must keep, in the order they are checked."""
    return [
        ("pct_out_of_range", F.coalesce(*[F.when(_outside(c, 0, 100), True) for c in PCT_COLUMNS],
                                        F.lit(False))),
        ("negative_inventory", F.col("typical_inventory_days") < 0),
        ("unknown_active_state",
         ~clean_lower(F.col("scenario_already_active")).isin(*ACTIVE_VALUES)),
    ]


def curate_scenarios(scenarios: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Scenario rows with flags normalised and the first broken rule in ``reason``.

    ``more`` names further columns to keep as they are.
    """
    rows = distinct_scenarios(scenarios)
    return rows.select(
        *SCENARIO_KEY, "scenario", *NUMERIC_COLUMNS,
        *[normalise_flag(stored_flag_column(h)).alias(stored_flag_column(h)) for h in HORIZONS],
        "annual_chip_spend_b", "gdp_impact_b_if_prolonged", "domestic_coverage_pct_2030",
        clean_lower(F.col("scenario_already_active")).alias("scenario_already_active"),
        *more, first_broken_rule(scenario_rules()).alias("reason"),
    )
