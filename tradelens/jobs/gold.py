"""Gate, checks and gold jobs: validating silver, publishing the star schema, keeping
current tables of revised landings, and incremental or streaming refreshes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelens.jobs.common import SILVER_PATH_SETTING, raw_trade, silver, table
from tradelens.jobs.financials import financials_table
from tradelens.jobs.trade import written_silver
from tradelens.operators import keys
from tradelens.operators.differences import differing_rows
from tradelens.operators.versions import read_if_present
from tradelens.plans import gold as goldplans
from tradelens.plans import quality, snapshots
from tradelens.plans.awards import curate_awards
from tradelens.plans.refresh import refresh_years, touched_years
from tradelens.plans.revisions import flow_table, read_current_flows
from tradelens.plans.scenarios import SCENARIO_NOTES, curate_scenarios
from tradelens.plans.silver import filter_counts, read_silver, silver_trade
from tradelens.schemas import SILVER_TRADE, TRADE_FLOWS
from tradelens.session import run_folder, shared_root
from tradelens.sources.sinks import write_partitioned
from tradelens.streaming.flow_state import (
    CHANGES, append_stream, exporter_changes, flow_history, log_versions, summed_changes)
from tradelens.streaming.trade_stream import landed_trade, merge_stream, run_to_end

GOLD_NAMESPACE = "gold"
DECLARED_KEYS = {
    "countries": ["country_code"],
    "hs_products": ["hs6_code"],
    "companies": ["ticker"],
    "subsidy_awards": ["award_id"],
    "disruption_scenarios": ["scenario_code", "industry"],
    "source_registry": ["source_id"],
}
# Landing time after which rows count as newly landed for an incremental refresh.
REFRESH_SINCE = "2025-01-01 00:00:00"


def _gold_location(spark: SparkSession, namespace: str) -> str:
    """Where a namespace's gold tables keep their files.

    With a persistent metastore every application shares one gold folder, so reruns
    replace the same tables.  With Spark's in-memory catalog the tables live only as long
    as the session, so each application gets its own folder and concurrent applications
    never write into each other's tables.
    """
    root = f"{shared_root(spark)}/warehouse"
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
        root = f"{root}/{spark.sparkContext.applicationId}"
    return f"{root}/{namespace}"


def _gated_silver(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Silver and the report of its quality gate.

    The expected row count is the number of raw rows that the filters pass, counted from the raw table, so a lookup
    that multiplied rows would show.
    """
    rows = silver(spark, base)
    passed = filter_counts(raw_trade(spark, base)).where("step = 'positive_value'").first()["rows_kept"]
    return rows, quality.silver_gate(rows, int(passed))


def validate_silver_trade(spark: SparkSession, base: str) -> DataFrame:
    """Run silver's quality gate and keep the report."""
    path = f"{run_folder(spark, 'silver_gate')}/report"
    _gated_silver(spark, base)[1].write.parquet(path)
    return spark.read.parquet(path)


def publish_trade_fact(spark: SparkSession, base: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Gate silver, then replace the gold fact with it; a failed gate publishes nothing."""
    goldplans.create_tables(spark, namespace, _gold_location(spark, namespace))
    goldplans.publish_fact(*_gated_silver(spark, base), namespace)
    return goldplans.read_fact(spark, namespace)


def stale_fact_rows(spark: SparkSession, base: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """The rows that publishing the fact again would add or remove; without a fact, all of silver."""
    goldplans.create_tables(spark, namespace, _gold_location(spark, namespace))
    rows = differing_rows(silver(spark, base), goldplans.read_fact(spark, namespace), "year")
    return rows.withColumnsRenamed({"left_rows": "silver_rows", "right_rows": "fact_rows"})


def _load_dimensions(spark: SparkSession, base: str, namespace: str, times: int = 1) -> None:
    goldplans.create_tables(spark, namespace, _gold_location(spark, namespace))
    frames = goldplans.dimension_frames(spark, table(spark, base, "countries"),
                                        table(spark, base, "hs_products"))
    for _ in range(times):
        goldplans.load_dimensions(spark, namespace, frames)


def load_gold_dimensions(spark: SparkSession, base: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Create and load the three dimensions twice; the report shows reruns change nothing."""
    _load_dimensions(spark, base, namespace, times=2)
    return goldplans.dimension_report(spark, namespace)


def load_gold_marts(spark: SparkSession, base: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Load the company, financials, award and scenario tables twice and report their totals.

    Awards and scenarios that break a rule stay out.
    """
    goldplans.create_tables(spark, namespace, _gold_location(spark, namespace), goldplans.MART_COLUMNS)
    awards, scenarios = table(spark, base, "subsidy_awards"), table(spark, base, "disruption_scenarios")
    clean = F.col("reason").isNull()
    frames = {
        "dim_company": goldplans.company_dimension(
            table(spark, base, "companies"), table(spark, base, "countries"), awards),
        "company_financials": financials_table(spark, base),
        "subsidy_awards": curate_awards(awards).where(clean),
        "disruption_scenarios": curate_scenarios(scenarios, SCENARIO_NOTES).where(clean),
    }
    for _ in range(2):
        goldplans.load_dimensions(spark, namespace, frames)
    return goldplans.mart_report(spark, namespace)


def star_trade_view(spark: SparkSession, base: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Publish the gold tables and register ``star_trade_view`` over them."""
    _load_dimensions(spark, base, namespace)
    publish_trade_fact(spark, base, namespace)
    star = goldplans.star_trade(goldplans.read_fact(spark, namespace),
                                spark.table(f"{namespace}.dim_country"),
                                spark.table(f"{namespace}.dim_product"),
                                spark.table(f"{namespace}.dim_year"))
    star.createOrReplaceTempView("star_trade_view")
    return spark.table("star_trade_view")


def reconcile_silver_fact(spark: SparkSession, base: str, namespace: str = GOLD_NAMESPACE) -> DataFrame:
    """Per year, silver against the published fact: counts and totals must agree."""
    fact = publish_trade_fact(spark, base, namespace)
    return quality.reconcile_by_year(silver(spark, base), fact)


def refresh_silver_years(spark: SparkSession, base: str, since: str = REFRESH_SINCE) -> DataFrame:
    """Silver built from rows landed up to ``since``, then refreshed for the years that
    later landings touch; returns the whole silver table read back."""
    raw, countries = raw_trade(spark, base), table(spark, base, "countries")
    path = f"{run_folder(spark, 'silver_refresh')}/silver_trade"
    earlier = raw.where(F.col("loaded_at") <= F.lit(since).cast("timestamp_ntz"))
    write_partitioned(silver_trade(earlier, countries), path, ["year"], replace="all")
    refresh_years(raw, countries, path, touched_years(raw, since))
    return read_silver(spark, path)


def check_row_count(spark: SparkSession, base: str,
                    expected: int = quality.EXPECTED_RAW_ROWS) -> DataFrame:
    """The raw trade table holds exactly ``expected`` rows."""
    return quality.check_row_count(raw_trade(spark, base), expected)


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Critical raw trade columns carry no nulls."""
    return quality.check_not_null(raw_trade(spark, base))


def check_sign(spark: SparkSession, base: str) -> DataFrame:
    """Silver values are positive and financial revenue is never negative."""
    return quality.check_sign(silver(spark, base), financials_table(spark, base))


def check_year_range(spark: SparkSession, base: str, lo: int = quality.FIRST_YEAR,
                     hi: int = quality.LAST_YEAR) -> DataFrame:
    """Silver years start and end at the expected bounds."""
    return quality.check_year_range(silver(spark, base), lo, hi)


def check_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Every expected year and both categories occur in silver."""
    return quality.check_coverage(silver(spark, base))


def check_top_exporter(spark: SparkSession, base: str,
                       expected_name: str = quality.EXPECTED_TOP_EXPORTER) -> DataFrame:
    """The largest named exporter is the expected one."""
    return quality.check_top_exporter(silver(spark, base), expected_name)


def check_silver_schema(spark: SparkSession, base: str) -> DataFrame:
    """The stored silver table has exactly the declared columns and types."""
    path = spark.conf.get(SILVER_PATH_SETTING, None) or written_silver(spark, base)
    return quality.check_schema(spark.read.parquet(path), SILVER_TRADE)


def check_spot_values(spark: SparkSession, base: str,
                      figures: DataFrame | Iterable[tuple[str, int, str, float]] = (),
                      tolerance: float = quality.SPOT_TOLERANCE) -> DataFrame:
    """Financial figures against published values, which the caller gives."""
    return quality.check_spot_values(financials_table(spark, base), figures, tolerance)


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    """Declared keys of the landed reference tables are unique and never null."""
    return quality.check_primary_keys({name: (table(spark, base, name), cols)
                                       for name, cols in DECLARED_KEYS.items()})


def candidate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every smallest set of columns that identifies a landed table's rows, and whether it is the declared key."""
    names = ["trade_flows", "countries", "hs_products", "companies", "statement_lines", "subsidy_awards"]
    found = [(name, list(key), list(key) == DECLARED_KEYS.get(name))
             for name in names for key in keys.candidate_keys(table(spark, base, name))]
    return spark.createDataFrame(found, "table_name string, key_columns array<string>, declared boolean")


def publish_fact_snapshots(spark: SparkSession, base: str, namespace: str | None = None) -> DataFrame:
    """Publish the trade fact as it stood at the end of each year in which rows landed.

    ``namespace`` keeps the releases, so that a later call adds only new ones; without one, every call starts anew.
    """
    folder = run_folder(spark, "fact_releases")
    if namespace is None:
        namespace = f"releases_{folder[-12:]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{folder}'")
    raw = raw_trade(spark, base)
    years = sorted(r[0] for r in raw.select(F.year("loaded_at")).distinct().collect() if r[0] is not None)
    if not years:
        return spark.createDataFrame([], "snapshot_year int, year int, flows long, total_usd double, is_current boolean")
    for year in years:
        snapshots.publish_release(snapshots.release_rows(raw, year), namespace, str(year), f"{folder}/fact_{year}")
    return snapshots.release_report(spark, namespace, years)


def upsert_trade_revisions(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Merge the landed trade rows into the current-flows table and read it back.

    ``folder`` keeps the table, so that a later call merges into it; without one, every call
    starts a new table.
    """
    flows = flow_table(spark, folder or run_folder(spark, "current_flows"))
    flows.merge(raw_trade(spark, base))
    return read_current_flows(flows)


def _trade_stream(spark: SparkSession, base: str) -> DataFrame:
    """The landed trade table as a stream, be it one file or a folder of files."""
    # The brackets make the path a pattern, which a stream takes for either.
    return landed_trade(spark, f"{base.rstrip('/')}/trade_flows.parque[t]")


def stream_trade_ingest(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the landed trade files into the current-flows table and read the table back.

    ``folder`` keeps the table and the stream's progress, so that a later call takes only
    files that landed since; without one, every call starts anew.
    """
    folder = folder or run_folder(spark, "trade_stream")
    flows = flow_table(spark, f"{folder}/current_flows")
    run_to_end(merge_stream(_trade_stream(spark, base), flows, f"{folder}/checkpoint"))
    return read_current_flows(flows)


def stream_exporter_totals(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Running semiconductor totals per exporter and year; a revision replaces its flow's old value.

    The stream remembers each flow's value and appends only what changes.  ``folder`` keeps table, state
    and progress between calls, as for ``stream_trade_ingest``.
    """
    folder = folder or run_folder(spark, "exporter_totals_stream")
    append_stream(exporter_changes(_trade_stream(spark, base)), folder)
    changes = read_if_present(spark, f"{folder}/rows", StructType.fromDDL(CHANGES))
    return summed_changes(changes, table(spark, base, "countries"))


def stream_flow_history(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the landed trade files into a log of distinct rows and read every flow's history from it.

    ``folder`` keeps log and progress between calls, as for ``stream_trade_ingest``.
    """
    folder = folder or run_folder(spark, "flow_history_stream")
    log_versions(_trade_stream(spark, base), folder)
    return flow_history(read_if_present(spark, f"{folder}/rows", TRADE_FLOWS))


def country_listing(spark: SparkSession, base: str) -> DataFrame:
    """The country dimension, key players first and then by name, numbered."""
    return goldplans.country_listing(table(spark, base, "countries"))
