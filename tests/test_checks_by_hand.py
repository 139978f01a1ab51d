"""Checks and roll-ups on rows worked out by hand: passing, failing and empty input."""

import pytest

from tests.rows import trade
from tradelens.plans import quality
from tradelens.plans.trade import preview, trade_by_category
from tradelens.schemas import FINANCIALS, SILVER_TRADE


def silver(spark, rows):
    """Rows of (year, exporter, exporter name, category, value)."""
    return spark.createDataFrame([(y, e, 9, "854110", v, c, None, name, None, None)
                                  for y, e, name, c, v in rows], SILVER_TRADE)


def outcomes(report):
    return {(r["target"], r["observed"], r["passed"]) for r in report.collect()}


def test_row_count(spark):
    raw = trade(spark, [(2020, 1, 2, 854110, 1.0), (2020, 1, 2, 854110, 1.0)])
    assert outcomes(quality.check_row_count(raw, 2)) == {("trade_flows", "2", True)}
    assert outcomes(quality.check_row_count(raw, 3)) == {("trade_flows", "2", False)}
    assert outcomes(quality.check_row_count(raw.limit(0), 3)) == {("trade_flows", "0", False)}


def test_not_null(spark):
    raw = trade(spark, [(2020, 1, None, 854110, 1.0), (2020, 1, 2, 854110, None), (2020, 1, None, 1, 1.0)])
    assert outcomes(quality.check_not_null(raw, ["i", "j", "v"])) == {
        ("i", "0", True), ("j", "2", False), ("v", "1", False)}
    assert outcomes(quality.check_not_null(raw.limit(0), ["i"])) == {("i", "0", True)}


@pytest.mark.parametrize("value,revenue,expected", [
    (5.0, 0.0, {("silver.trade_value_usd", "0", True), ("financials.revenue_b", "0", True)}),
    (0.0, -1.0, {("silver.trade_value_usd", "1", False), ("financials.revenue_b", "1", False)})])
def test_sign(spark, value, revenue, expected):
    sales = silver(spark, [(2020, 1, "A", "Other", value)])
    fin = spark.createDataFrame([("T", "t", "memory", 2020, revenue, None, None, None)], FINANCIALS)
    assert outcomes(quality.check_sign(sales, fin)) == expected
    assert all(r["passed"] for r in quality.check_sign(sales.limit(0), fin.limit(0)).collect())


def test_top_exporter(spark):
    sales = silver(spark, [(2020, 1, "A", "Other", 5.0), (2020, 2, "B", "Other", 3.0), (2021, 2, "B", "Other", 3.0),
                           (2020, 3, None, "Other", 99.0)])
    assert outcomes(quality.check_top_exporter(sales, "B")) == {("silver.exporter_name", "B", True)}
    assert outcomes(quality.check_top_exporter(sales, "A")) == {("silver.exporter_name", "B", False)}
    assert outcomes(quality.check_top_exporter(sales.limit(0), "A")) == {("silver.exporter_name", "", False)}


def test_categories_roll_up(spark):
    sales = silver(spark, [(2020, 1, "A", "x", 1.5), (2020, 1, "A", "x", 1.5), (2021, 1, "A", "x", 2.0),
                           (2021, 1, "A", "y", 4.0)])
    assert {tuple(r) for r in trade_by_category(sales).collect()} == {
        ("x", 2020, 2, 3.0), ("x", 2021, 1, 2.0), ("x", None, 3, 5.0), ("y", 2021, 1, 4.0), ("y", None, 1, 4.0)}
    assert trade_by_category(sales.limit(0)).count() == 0


def test_preview_shows_some_rows_whole(spark):
    sales = silver(spark, [(2020, n, "A", "x", 1.0) for n in range(8)])
    shown = preview(sales, 5).collect()
    assert len(set(shown)) == 5 and set(shown) <= set(sales.collect())
    assert preview(sales.limit(0), 5).collect() == []
