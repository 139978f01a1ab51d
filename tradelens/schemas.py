"""Declared schemas of the landed tables and of the layers built from them.

Reading under a declared schema skips type inference (an extra pass over the data) and
makes a file with a column of the wrong type fail the load instead of drifting silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADE_FLOWS = _schema(
    ("t", IntegerType()), ("i", IntegerType()), ("j", IntegerType()), ("k", IntegerType()),
    ("v", DoubleType()), ("q", DoubleType()), ("src_file", StringType()),
    ("loaded_at", TimestampNTZType()),
)

# The columns of an annual trade file.
TRADE_CSV = StructType(TRADE_FLOWS.fields[:6])

COUNTRIES = _schema(
    ("country_code", IntegerType()), ("iso3", StringType()), ("country_name", StringType()),
    ("region", StringType()), ("is_key_player", BooleanType()),
)

HS_PRODUCTS = _schema(
    ("hs6_code", StringType()), ("description", StringType()), ("unit", StringType()),
    ("hs_revision", StringType()),
)

COMPANIES = _schema(
    ("ticker", StringType()), ("company_name", StringType()), ("company_type", StringType()),
    ("hq_country_code", IntegerType()), ("hq_city", StringType()), ("founded_year", IntegerType()),
    ("reporting_currency", StringType()),
)

STATEMENT_LINES = _schema(
    ("ticker", StringType()), ("period_end", DateType()), ("statement", StringType()),
    ("line_item", StringType()), ("amount", DoubleType()), ("fetched_at", TimestampNTZType()),
)

SUBSIDY_AWARDS = _schema(
    ("award_id", LongType()), ("company", StringType()), ("state", StringType()),
    ("city", StringType()), ("chips_type", StringType()), ("announced_amount_b", DoubleType()),
    ("finalized_amount_b", DoubleType()), ("status", StringType()), ("date_proposed", DateType()),
    ("date_finalized", DateType()), ("expected_completion", IntegerType()), ("notes", StringType()),
)

DISRUPTION_SCENARIOS = _schema(
    ("scenario", StringType()), ("scenario_code", StringType()), ("industry", StringType()),
    ("foundry_dependency_pct", IntegerType()), ("materials_dependency_pct", IntegerType()),
    ("typical_inventory_days", IntegerType()), ("hits_wall_30day", StringType()),
    ("hits_wall_60day", StringType()), ("hits_wall_90day", StringType()),
    ("hits_wall_180day", StringType()), ("annual_chip_spend_b", DoubleType()),
    ("gdp_impact_b_if_prolonged", DoubleType()), ("domestic_coverage_pct_2030", IntegerType()),
    ("current_status_of_scenario", StringType()), ("scenario_already_active", StringType()),
    ("key_chips_affected", StringType()), ("real_world_precedent", StringType()),
)

DATA_DICTIONARY = _schema(
    *[(name, StringType()) for name in (
        "dataset", "column_name", "data_type", "description", "source_id", "reliability_tier",
        "example_value", "transformation_notes", "verification_status",
    )]
)

SOURCE_REGISTRY = _schema(
    ("source_id", StringType()), ("publisher", StringType()), ("title", StringType()),
    ("url", StringType()), ("publication_date", DateType()), ("accessed_date", DateType()),
    ("reliability_tier", IntegerType()), ("tier_label", StringType()),
    ("used_in_dataset", StringType()), ("used_for", StringType()), ("notes", StringType()),
)

# The ten-column silver trade table.
SILVER_TRADE = _schema(
    ("year", IntegerType()), ("exporter_code", IntegerType()), ("importer_code", IntegerType()),
    ("hs6_code", StringType()), ("trade_value_usd", DoubleType()),
    ("semiconductor_category", StringType()), ("exporter_iso3", StringType()),
    ("exporter_name", StringType()), ("importer_iso3", StringType()),
    ("importer_name", StringType()),
)

# The eight-column company financials table, in USD billions.
FINANCIALS = _schema(
    ("ticker", StringType()), ("company_name", StringType()), ("company_type", StringType()),
    ("fiscal_year", IntegerType()), ("revenue_b", DoubleType()), ("rd_spend_b", DoubleType()),
    ("capex_b", DoubleType()), ("currency_note", StringType()),
)

TABLES = {
    "trade_flows": TRADE_FLOWS,
    "countries": COUNTRIES,
    "hs_products": HS_PRODUCTS,
    "companies": COMPANIES,
    "statement_lines": STATEMENT_LINES,
    "subsidy_awards": SUBSIDY_AWARDS,
    "disruption_scenarios": DISRUPTION_SCENARIOS,
    "data_dictionary": DATA_DICTIONARY,
    "source_registry": SOURCE_REGISTRY,
}
