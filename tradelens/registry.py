"""Every runnable job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradelens.jobs import awards, financials, gold, lineage, trade

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "build_silver_trade": trade.build_silver_trade,
    "top_exporters": trade.top_exporters,
    "top_exporters_in_year": trade.top_exporters_in_year,
    "top_named_exporters": trade.top_named_exporters,
    "top_exporters_scaled": trade.top_exporters_scaled,
    "preview_silver": trade.preview_silver,
    "trade_by_category": trade.trade_by_category,
    "country_presence": trade.country_presence,
    "silver_lookup_coverage": trade.silver_lookup_coverage,
    "export_concentration": trade.export_concentration,
    "product_export_concentration": trade.product_export_concentration,
    "bilateral_region_flows": trade.bilateral_region_flows,
    "bilateral_country_flows": trade.bilateral_country_flows,
    "trade_by_period": trade.trade_by_period,
    "import_source_concentration": trade.import_source_concentration,
    "exporter_yoy_growth": trade.exporter_yoy_growth,
    "exporter_share_shift": trade.exporter_share_shift,
    "approx_value_quantiles": trade.approx_value_quantiles,
    "heavy_hitter_pairs": trade.heavy_hitter_pairs,
    "semiconductor_filter_selectivity": trade.semiconductor_filter_selectivity,
    "trade_by_product_hierarchy": trade.trade_by_product_hierarchy,
    "exporter_product_diversity": trade.exporter_product_diversity,
    "approx_partner_counts": trade.approx_partner_counts,
    "revision_audit": trade.revision_audit,
    "price_volume_split": trade.price_volume_split,
    "restated_exports": trade.restated_exports,
    "supply_fragility_trend": trade.supply_fragility_trend,
    "double_counted_trade": trade.double_counted_trade,
    "export_breaks": trade.export_breaks,
    "diff_trade_releases": trade.diff_trade_releases,
    "link_counts_by_span": trade.link_counts_by_span,
    "code_hierarchy": trade.code_hierarchy,
    "null_profile": trade.null_profile,
    "describe_silver_schema": trade.describe_silver_schema,
    "ingest_raw_trade": trade.ingest_raw_trade,
    "land_trade_csv": trade.land_trade_csv,
    "build_financials": financials.build_financials,
    "pivot_statements": financials.pivot_statements,
    "align_statements": financials.align_statements,
    "gross_margin": financials.gross_margin,
    "capex_cycle": financials.capex_cycle,
    "flag_recipients": financials.flag_recipients,
    "recipient_capex_comparison": financials.recipient_capex_comparison,
    "financials_summary": financials.financials_summary,
    "upsert_statement_restatements": financials.upsert_statement_restatements,
    "award_scorecard": awards.award_scorecard,
    "award_timeline": awards.award_timeline,
    "award_states": awards.award_states,
    "award_state_gap": awards.award_state_gap,
    "award_listing": awards.award_listing,
    "award_company_concentration": awards.award_company_concentration,
    "headline_metrics": awards.headline_metrics,
    "land_awards_csv": awards.land_awards_csv,
    "match_award_recipients": awards.match_award_recipients,
    "inventory_wall_flags": awards.inventory_wall_flags,
    "scenario_matrix": awards.scenario_matrix,
    "scenario_impact": awards.scenario_impact,
    "scenario_listing": awards.scenario_listing,
    "load_curated_awards": awards.load_curated_awards,
    "load_curated_scenarios": awards.load_curated_scenarios,
    "quarantine_summary": awards.quarantine_summary,
    "load_data_dictionary": lineage.load_data_dictionary,
    "column_lineage": lineage.column_lineage,
    "unsourced_columns": lineage.unsourced_columns,
    "reliability_summary": lineage.reliability_summary,
    "dictionary_drift": lineage.dictionary_drift,
    "validate_silver_trade": gold.validate_silver_trade,
    "publish_trade_fact": gold.publish_trade_fact,
    "load_gold_dimensions": gold.load_gold_dimensions,
    "load_gold_marts": gold.load_gold_marts,
    "star_trade_view": gold.star_trade_view,
    "reconcile_silver_fact": gold.reconcile_silver_fact,
    "stale_fact_rows": gold.stale_fact_rows,
    "refresh_silver_years": gold.refresh_silver_years,
    "check_row_count": gold.check_row_count,
    "check_not_null": gold.check_not_null,
    "check_sign": gold.check_sign,
    "check_year_range": gold.check_year_range,
    "check_coverage": gold.check_coverage,
    "check_top_exporter": gold.check_top_exporter,
    "check_silver_schema": gold.check_silver_schema,
    "check_spot_values": gold.check_spot_values,
    "check_primary_keys": gold.check_primary_keys,
    "candidate_keys": gold.candidate_keys,
    "publish_fact_snapshots": gold.publish_fact_snapshots,
    "upsert_trade_revisions": gold.upsert_trade_revisions,
    "stream_trade_ingest": gold.stream_trade_ingest,
    "stream_exporter_totals": gold.stream_exporter_totals,
    "stream_flow_history": gold.stream_flow_history,
    "country_listing": gold.country_listing,
}
