import datetime as dt

from pyspark.sql import functions as F

from tests import rows as R
from tests.plans import plan_text
from tradelens.operators import tables as T
from tradelens.plans import trade as tradeplans
from tradelens.plans.silver import build_silver_trade


def _df(spark):
    return spark.createDataFrame(
        [(2020, "a", 1.25, "x / y"), (2020, "b", None, None), (2021, "a", 2.5, "z"),
         (2021, None, 0.25, " / ")],
        "year int, key string, value double, items string")


def test_counts_sums_ranges_and_distincts(spark):
    df = _df(spark)
    assert T.row_count(df).first().rows == 4
    assert {(r.year, r.rows) for r in T.count_by(df, ["year"]).collect()} == {(2020, 2), (2021, 2)}
    assert {r.key: r.total for r in T.sum_by(df, ["key"], "value").collect()} == {
        "a": 3.75, "b": None, None: 0.25}
    assert T.count_where(df, F.col("value") > 1).first().matches == 2
    rng = T.value_range(df, "value").first()
    assert (rng.min_value, rng.max_value) == (0.25, 2.5)
    assert [r.key for r in T.distinct_values(df, "key").collect()] == [None, "a", "b"]
    assert T.distinct_count(df, "key").first().distinct_values == 2
    means = {r.year: r.mean_value for r in T.mean_by(df, ["year"], ["value"], scale=2).collect()}
    assert means == {2020: 1.25, 2021: 1.375}


def test_filters_renames_and_sorts(spark):
    df = _df(spark)
    assert T.filter_equals(df, year=2021, key="a").count() == 1
    assert T.filter_null(df, "value").count() == 3
    assert T.filter_null(df, "value", keep_null=True).count() == 1
    renamed = T.rename_columns(df, {"year": "fiscal_year"})
    assert renamed.columns[0] == "fiscal_year"
    assert T.drop_columns(df, ["items"]).columns == ["year", "key", "value"]
    ordered = T.sort_by(df, [F.col("year").desc(), F.col("key").asc_nulls_last()]).collect()
    assert [(r.year, r.key) for r in ordered] == [(2021, "a"), (2021, None), (2020, "a"), (2020, "b")]


def test_explode_delimited_keeps_rows_without_items(spark):
    got = sorted((r.year, r.key or "", r.items or "")
                 for r in T.explode_delimited(_df(spark), "items").collect())
    assert got == [(2020, "a", "x"), (2020, "a", "y"), (2020, "b", ""), (2021, "", ""), (2021, "a", "z")]


def test_attach_company_and_fiscal_year(spark):
    facts = spark.createDataFrame([("T1", dt.date(2024, 3, 31)), ("T9", dt.date(2024, 3, 31))],
                                  "ticker string, period_end date")
    companies = R.companies(spark, [("T1", "One", "foundry", 1, "c", 2000, "USD")])
    out = T.attach_company(facts, companies).select("ticker", "company_type",
                                                    T.fiscal_year(F.col("period_end")).alias("fy"))
    assert [tuple(r) for r in out.collect()] == [("T1", "foundry", 2024)]


def test_year_filter_prunes_written_partitions(spark, tmp_path):
    raw = R.trade(spark, [(2023, 1, 2, 854110, 1.0), (2024, 1, 2, 854110, 2.0)])
    built = build_silver_trade(raw, R.countries(spark), str(tmp_path / "silver"))
    query = tradeplans.top_exporters(built.table, k=10, year=2024)
    text = plan_text(query)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    assert [r.total_export_usd for r in query.collect()] == [2000.0]


def test_jobs_read_a_published_silver_table_when_configured(spark, small_dir, tmp_path):
    from tradelens.jobs import trade
    from tradelens.jobs.common import SILVER_PATH_SETTING
    from tradelens.plans.silver import build_silver_trade as write_silver
    from tradelens.sources.tables import read_table

    derived = sorted(tuple(r) for r in trade.export_concentration(spark, small_dir).collect())
    path = str(tmp_path / "published")
    write_silver(read_table(spark, small_dir, "trade_flows"), read_table(spark, small_dir, "countries"), path)
    spark.conf.set(SILVER_PATH_SETTING, path)
    try:
        plan = plan_text(trade.top_exporters_in_year(spark, small_dir))
        published = sorted(tuple(r) for r in trade.export_concentration(spark, small_dir).collect())
    finally:
        spark.conf.unset(SILVER_PATH_SETTING)
    assert published == derived
    assert "published" in plan and "PartitionFilters" in plan


def test_null_profile_per_table(spark):
    from tradelens.plans.raw import null_profile
    a = spark.createDataFrame([(1, None), (None, float("nan"))], "x int, y double")
    b = spark.createDataFrame([("k",)], "z string")
    got = sorted(tuple(r) for r in null_profile({"a": a, "b": b}).collect())
    assert got == [("a", "x", 1, 1, 2), ("a", "y", 2, 1, 2), ("b", "z", 1, 0, 1)]
