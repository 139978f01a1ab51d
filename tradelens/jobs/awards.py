"""Award and scenario jobs: panels, curated loads with quarantine, and headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.jobs.common import table
from tradelens.plans import awards as awardplans
from tradelens.plans import scenarios as scenplans
from tradelens.schemas import SUBSIDY_AWARDS
from tradelens.session import run_folder
from tradelens.sources.tables import load_typed_csv


def award_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Award counts, amounts and funding gap per status and chip type with subtotals."""
    return awardplans.award_scorecard(table(spark, base, "subsidy_awards"))


def award_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Awards, unsigned awards and mean days to signature per expected completion year."""
    return awardplans.award_timeline(table(spark, base, "subsidy_awards"))


def award_states(spark: SparkSession, base: str) -> DataFrame:
    """Awards and announced amounts per listed state."""
    return awardplans.award_states(table(spark, base, "subsidy_awards"))


def award_state_gap(spark: SparkSession, base: str) -> DataFrame:
    """Announced against finalized award amounts per listed state."""
    return awardplans.award_state_gap(table(spark, base, "subsidy_awards"))


def award_listing(spark: SparkSession, base: str) -> DataFrame:
    """The award panel's listing, largest announced amount first."""
    return awardplans.award_listing(table(spark, base, "subsidy_awards"))


def headline_metrics(spark: SparkSession, base: str,
                     budget_b: float = awardplans.PROGRAMME_BUDGET_B) -> DataFrame:
    """Amount awarded against the budget and scenarios already active."""
    return awardplans.headline_metrics(table(spark, base, "subsidy_awards"),
                                       table(spark, base, "disruption_scenarios"), budget_b)


def inventory_wall_flags(spark: SparkSession, base: str) -> DataFrame:
    """Derived out-of-stock flags per scenario, industry and horizon."""
    return scenplans.inventory_wall_flags(table(spark, base, "disruption_scenarios"))


def scenario_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Stored against derived out-of-stock flags, one row per horizon."""
    return scenplans.scenario_matrix(table(spark, base, "disruption_scenarios"))


def scenario_impact(spark: SparkSession, base: str) -> DataFrame:
    """GDP impact, industries out of stock and spend-weighted exposure per scenario."""
    return scenplans.scenario_impact(table(spark, base, "disruption_scenarios"))


def _split_and_write(curated: DataFrame, folder: str) -> DataFrame:
    """Write clean rows and quarantined rows (with their reason) apart, in one pass, and
    return both read back."""
    flagged = curated.withColumn("quarantined", F.col("reason").isNotNull())
    flagged.write.mode("overwrite").partitionBy("quarantined").parquet(folder)
    return curated.sparkSession.read.schema(flagged.schema).parquet(folder).select(*curated.columns)


def load_curated_awards(spark: SparkSession, base: str) -> DataFrame:
    """Load awards under their declared types, drop repeats, quarantine rule breakers."""
    curated = awardplans.curate_awards(table(spark, base, "subsidy_awards"))
    return _split_and_write(curated, run_folder(spark, "curated_awards"))


def load_curated_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Load scenarios under declared types, normalise flags, quarantine bad values."""
    curated = scenplans.curate_scenarios(table(spark, base, "disruption_scenarios"))
    return _split_and_write(curated, run_folder(spark, "curated_scenarios"))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows per broken rule in the curated award and scenario loads."""
    awards = awardplans.curate_awards(table(spark, base, "subsidy_awards"))
    scenarios = scenplans.curate_scenarios(table(spark, base, "disruption_scenarios"))
    return (awardplans.quarantine_summary(awards, "subsidy_awards")
            .unionByName(awardplans.quarantine_summary(scenarios, "disruption_scenarios")))


def award_company_concentration(spark: SparkSession, base: str) -> DataFrame:
    """How much of each chip type's announced subsidy goes to its largest recipients."""
    return awardplans.award_company_concentration(table(spark, base, "subsidy_awards"))


def scenario_listing(spark: SparkSession, base: str) -> DataFrame:
    """The scenario panel's listing of every scenario and industry."""
    return scenplans.scenario_listing(table(spark, base, "disruption_scenarios"))


def match_award_recipients(spark: SparkSession, base: str, min_similarity: float = 0.7) -> DataFrame:
    """The most similar listed company name for each award recipient."""
    return awardplans.match_recipients(table(spark, base, "subsidy_awards"), table(spark, base, "companies"),
                                       min_similarity)


def land_awards_csv(spark: SparkSession, sheet: str, path: str | None = None) -> DataFrame:
    """Land the award sheet, a CSV file or a folder of them, as a table and read it back.

    ``path`` is the table's place, which is replaced; without one, every call makes a new table.  A value that doesn't
    fit its declared type fails the load.
    """
    path = path or f"{run_folder(spark, 'bronze')}/subsidy_awards"
    load_typed_csv(spark, sheet, SUBSIDY_AWARDS).write.mode("overwrite").parquet(path)
    return spark.read.schema(SUBSIDY_AWARDS).parquet(path)
