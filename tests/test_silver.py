
from tests import rows as R
from tests.plans import plan_text
from tradelens.plans import trade as tradeplans
from tradelens.plans.silver import SILVER_COLUMNS, build_silver_trade, silver_trade


def test_only_positive_rounded_values_survive(spark):
    raw = R.trade(spark, [
        (2020, 1, 2, 854110, 1.5),
        (2020, 1, 2, 854110, 0.0),
        (2020, 1, 2, 854110, -1.0),
        (2020, 1, 2, 854110, None),
        (2020, 1, 2, 854110, float("nan")),
        (2020, 1, 2, 854110, 0.000004),
        (2020, 1, 2, 280410, 9.0),
    ])
    out = silver_trade(raw, R.countries(spark)).collect()
    assert [r.trade_value_usd for r in out] == [1500.0]
    assert out[0].hs6_code == "854110"
    assert out[0].semiconductor_category == "Discrete Semiconductors"


def test_unknown_codes_keep_null_names_and_duplicates_do_not_multiply(spark):
    countries = R.countries(spark, [
        (1, "AAA", "Alpha", "North", True),
        (1, "AAX", "ALPHA (old)", "North", True),
        (2, "BBB", " Beta ", "South", False),
    ])
    raw = R.trade(spark, [(2020, 1, 2, 854210, 1.0), (2020, 9, 2, 854210, 2.0),
                          (2020, 1, 9, 854210, 3.0)])
    out = silver_trade(raw, countries).orderBy("trade_value_usd").collect()
    assert len(out) == 3
    # Code 1 is listed twice; the smaller trimmed name wins ("ALPHA (old)" < "Alpha").
    assert out[0].exporter_name == "ALPHA (old)" and out[0].importer_name == "Beta"
    assert out[1].exporter_name is None and out[1].exporter_iso3 is None
    assert out[2].importer_name is None


def test_unnamed_exporters_rank_by_code_but_not_by_name(spark):
    raw = R.trade(spark, [(2020, 9, 2, 854210, 5.0), (2020, 1, 2, 854210, 1.0)])
    silver = silver_trade(raw, R.countries(spark))
    by_code = tradeplans.top_exporters(silver, k=10).collect()
    by_name = tradeplans.top_named_exporters(silver, k=5).collect()
    assert [r.exporter_code for r in by_code] == [9, 1]
    assert [r.exporter_name for r in by_name] == ["Alpha"]


def test_ties_at_rank_k_keep_the_lower_key(spark):
    raw = R.trade(spark, [(2020, 3, 2, 854210, 1.0), (2020, 2, 1, 854210, 1.0),
                          (2020, 1, 2, 854210, 1.0)])
    top = tradeplans.top_exporters(silver_trade(raw, R.countries(spark)), k=2).collect()
    assert [(r.rank, r.exporter_code) for r in top] == [(1, 1), (2, 2)]


def test_build_writes_year_partitions_and_reports_filters(spark, tmp_path):
    raw = R.trade(spark, [(2019, 1, 2, 854110, 1.0), (2020, 1, 2, 854110, 2.0),
                          (2020, 1, 2, 280410, 2.0), (2020, 1, 2, 854110, -2.0)])
    built = build_silver_trade(raw, R.countries(spark), str(tmp_path / "silver"))
    assert built.table.columns == SILVER_COLUMNS
    assert built.table.count() == 2
    assert sorted(p.name for p in (tmp_path / "silver").iterdir() if p.is_dir()) == [
        "year=2019", "year=2020"]
    report = {r.step: (r.rows_in, r.rows_kept) for r in built.filter_report.collect()}
    assert report == {"product_prefix": (4, 3), "positive_value": (3, 2)}


def test_shares_add_up_to_one_exactly(spark):
    raw = R.trade(spark, [(2020, i, 2, 854110, v) for i, v in
                          [(1, 0.1), (2, 0.2), (3, 0.3), (1, 0.7), (3, 0.01)]])
    conc = tradeplans.export_concentration(silver_trade(raw, R.countries(spark)))
    rows = conc.orderBy("rank", "exporter_code").collect()
    assert rows[-1].cumulative_share == 1.0
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-12
    assert [r.rank for r in rows] == [1, 2, 3]


def test_silver_plan_pushes_filters_and_broadcasts_lookup(spark, medium_dir):
    from tradelens.jobs.common import silver
    plan = plan_text(silver(spark, medium_dir))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(k,854100)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
