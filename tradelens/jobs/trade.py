"""Trade jobs: silver build, rankings, shares, flows and raw-table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.jobs.common import SILVER_PATH_SETTING, raw_trade, silver, table
from tradelens.plans import raw as rawplans
from tradelens.plans import trade as tradeplans
from tradelens.plans import revisions, stability
from tradelens.plans.silver import build_silver_trade as write_silver
from tradelens.plans.silver import SILVER_COLUMNS, name_roles, read_silver, silver_candidates
from tradelens.schemas import TRADE_CSV, TRADE_FLOWS
from tradelens.session import run_folder
from tradelens.sources.landing import land_csv
from tradelens.sources.tables import describe_schema


def land_trade_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Land the annual trade files, CSV, under ``folder`` as the bronze table and read it back.

    ``path`` is the table's place; without one, every call makes a new table.  Lines that
    don't fit the declared types are kept apart, and ``<path>_report`` counts both kinds.
    """
    path = path or f"{run_folder(spark, 'bronze')}/trade_flows"
    landed = land_csv(spark, folder, TRADE_CSV, path)
    landed.report.write.mode("overwrite").parquet(f"{path}_report")
    return landed.rows


def written_silver(spark: SparkSession, base: str) -> str:
    """Build silver into a new run folder and return its path; ``<path>_filters`` beside it
    tells how many rows each filter kept."""
    path = f"{run_folder(spark, 'silver')}/silver_trade"
    built = write_silver(raw_trade(spark, base), table(spark, base, "countries"), path)
    built.filter_report.write.mode("overwrite").parquet(f"{path}_filters")
    return path


def build_silver_trade(spark: SparkSession, base: str) -> DataFrame:
    """Build silver from raw trade, write it partitioned by year and return it read back."""
    return read_silver(spark, written_silver(spark, base))


def top_exporters(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ten exporter codes with the largest semiconductor exports over all years."""
    return tradeplans.top_exporters(silver(spark, base), k=k)


def top_exporters_in_year(spark: SparkSession, base: str, year: int = 2024,
                          k: int = 10) -> DataFrame:
    """The ten exporter codes with the largest semiconductor exports in one year."""
    return tradeplans.top_exporters(silver(spark, base), k=k, year=year, total_name="total_usd")


def top_named_exporters(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The five named exporting countries with the largest semiconductor exports."""
    return tradeplans.top_named_exporters(silver(spark, base), k=k)


def top_exporters_scaled(spark: SparkSession, base: str, unit: float = 1e12, digits: int = 2,
                         k: int = 10) -> DataFrame:
    """Named exporters in trillions of USD, ordered by the rounded figure."""
    return tradeplans.top_exporters_scaled(silver(spark, base), unit=unit, digits=digits, k=k)


def preview_silver(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """A handful of silver rows."""
    return tradeplans.preview(silver(spark, base), n)


def trade_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Rows and value per semiconductor category, per year and over all years."""
    return tradeplans.trade_by_category(silver(spark, base))


def country_presence(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows per listed country code as exporter and as importer."""
    return tradeplans.country_presence(silver(spark, base), table(spark, base, "countries"))


def silver_lookup_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Silver rows whose codes found, or missed, a country name, per role."""
    return tradeplans.lookup_coverage(silver(spark, base))


def export_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Exporter rank, share and cumulative share per year."""
    return tradeplans.export_concentration(silver(spark, base))


def bilateral_region_flows(spark: SparkSession, base: str) -> DataFrame:
    """Value from each origin region to each destination region per year."""
    return tradeplans.bilateral_region_flows(silver(spark, base), table(spark, base, "countries"))


def exporter_share_shift(spark: SparkSession, base: str) -> DataFrame:
    """Change of each exporter's share of semiconductor exports against the prior year."""
    return tradeplans.exporter_share_shift(silver(spark, base))


def bilateral_country_flows(spark: SparkSession, base: str) -> DataFrame:
    """Value from each origin country to each destination country per year, by name."""
    return tradeplans.bilateral_flows(silver(spark, base), table(spark, base, "countries"), "country")


def trade_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Mean annual value inside and outside each flagged period."""
    return tradeplans.trade_by_period(silver(spark, base))


def import_source_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Per importer and year: concentration of its sources and its largest source."""
    return tradeplans.import_source_concentration(silver(spark, base))


def exporter_yoy_growth(spark: SparkSession, base: str) -> DataFrame:
    """Year-on-year change of each exporter's value."""
    return tradeplans.exporter_yoy_growth(silver(spark, base))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, p90 and p99 of flow values per year and category."""
    return tradeplans.value_quantiles(silver(spark, base))


def heavy_hitter_pairs(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The top exporter-importer pairs by value over all years."""
    return tradeplans.heavy_hitter_pairs(silver(spark, base), k=k)


def semiconductor_filter_selectivity(spark: SparkSession, base: str) -> DataFrame:
    """How many raw rows the semiconductor product filter keeps and removes."""
    return rawplans.filter_selectivity(raw_trade(spark, base))


def trade_by_product_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Raw value rolled up by code, heading, chapter and year."""
    return rawplans.product_hierarchy_totals(raw_trade(spark, base))


def exporter_product_diversity(spark: SparkSession, base: str) -> DataFrame:
    """Distinct products, semiconductor products and partners per exporter and year."""
    return rawplans.exporter_product_diversity(raw_trade(spark, base))


def approx_partner_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct partner and product counts per exporter and year."""
    return rawplans.approx_partner_counts(raw_trade(spark, base))


def revision_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per year: revised and repeated flows, late landings and net value change."""
    return rawplans.revision_audit(raw_trade(spark, base))


def code_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Every product code with its heading, chapter, description and category."""
    return rawplans.code_hierarchy(table(spark, base, "hs_products"), raw_trade(spark, base))


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Null counts of every raw and silver column in one report, from one pass over the
    raw table: each raw row carries its silver columns and whether silver keeps it."""
    raw = raw_trade(spark, base)
    rows = name_roles(silver_candidates(raw), table(spark, base, "countries"))
    return rawplans.layered_null_profile(rows, {
        "raw": (list(raw.columns), None),
        "silver": (SILVER_COLUMNS, F.col("_keep")),
    })


def describe_silver_schema(spark: SparkSession, base: str) -> DataFrame:
    """The stored silver table's columns, positions and types, partition column included."""
    path = spark.conf.get(SILVER_PATH_SETTING, None) or written_silver(spark, base)
    return describe_schema(spark.read.parquet(path))


def ingest_raw_trade(spark: SparkSession, base: str) -> DataFrame:
    """Land the raw trade rows unchanged as a bronze table under the declared schema and
    return its per-year profile, read from what was landed."""
    path = f"{run_folder(spark, 'bronze')}/trade_flows"
    raw_trade(spark, base).write.mode("overwrite").parquet(path)
    return rawplans.raw_profile(spark.read.schema(TRADE_FLOWS).parquet(path))


def product_export_concentration(spark: SparkSession, base: str) -> DataFrame:
    """Exporter rank, share and cumulative share per semiconductor product and year."""
    return tradeplans.product_export_concentration(silver(spark, base))


def restated_exports(spark: SparkSession, base: str, as_of: str = "2026-03-24 00:00:00") -> DataFrame:
    """Exports and ranks as they were known at ``as_of`` against those known now."""
    return revisions.restated_exports(raw_trade(spark, base), as_of)


def diff_trade_releases(spark: SparkSession, base: str, as_of: str = "2026-03-24 00:00:00") -> DataFrame:
    """Every semiconductor flow whose value has changed since ``as_of``."""
    return revisions.diff_releases(raw_trade(spark, base), as_of)


def link_counts_by_span(spark: SparkSession, base: str) -> DataFrame:
    """About how many distinct buyer and product links each exporter had over any span of years.

    The yearly summaries are stored first; spans are answered from them.
    """
    path = f"{run_folder(spark, 'link_summaries')}/links"
    rawplans.link_summaries(raw_trade(spark, base)).write.parquet(path)
    return rawplans.links_by_span(spark.read.parquet(path))


def price_volume_split(spark: SparkSession, base: str) -> DataFrame:
    """Price and volume indexes of semiconductor trade per year and category."""
    landed = raw_trade(spark, base).dropDuplicates()
    return revisions.price_volume_split(revisions.current_flows(landed))


def supply_fragility_trend(spark: SparkSession, base: str) -> DataFrame:
    """Whether the chip supply chain gets less fragile from year to year."""
    return stability.supply_fragility_trend(silver(spark, base))


def double_counted_trade(spark: SparkSession, base: str) -> DataFrame:
    """How far the published fact overstates each exporter's semiconductor trade."""
    return stability.double_counted_trade(raw_trade(spark, base))


def export_breaks(spark: SparkSession, base: str, penalty: float = 0.5) -> DataFrame:
    """Years in which an exporter's trade moved to a lasting new level."""
    return stability.export_breaks(silver(spark, base), penalty)
