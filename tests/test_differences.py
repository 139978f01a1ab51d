"""Differences between tables, releases and summaries of links."""

import datetime as dt
import random
from collections import Counter

import pytest

from tests import rows as R
from tests.plans import plan_text
from tradelens.jobs import gold
from tradelens.operators.differences import differing_rows
from tradelens.plans.raw import link_summaries, links_by_span
from tradelens.plans.revisions import diff_releases

SCHEMA = "year int, name string, value double"


def test_rows_that_differ_are_named_with_their_counts(spark):
    rng = random.Random(2)
    rows = [(y, f"n{rng.randrange(300)}", float(rng.randrange(3))) for y in (2020, 2021, None) for _ in range(500)]
    other = rows[5:] + [rows[7], (2021, "new", None), (2021, "n1", float("nan")), (None, None, None)]
    left, right = Counter(map(str, rows)), Counter(map(str, other))
    got = differing_rows(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(other, SCHEMA), "year", twigs=16)
    expected = {k: (left[k], right[k]) for k in left | right if left[k] != right[k]}
    assert {str(tuple(r)[:3]): (r.left_rows, r.right_rows) for r in got.collect()} == expected


def test_equal_years_are_not_read_in_detail(spark, tmp_path):
    rows = [(y, f"n{i}", 1.0) for y in (2020, 2021, 2022) for i in range(50)]
    tables = []
    for name, own in (("a", rows), ("b", rows[:-1])):
        spark.createDataFrame(own, SCHEMA).write.partitionBy("year").parquet(str(tmp_path / name))
        tables.append(spark.read.parquet(str(tmp_path / name)).select("year", "name", "value"))
    found = differing_rows(*tables, "year")
    assert [tuple(r) for r in found.collect()] == [(2022, "n49", 1.0, 1, 0)]
    scans = [x for x in plan_text(found).splitlines() if "PartitionFilters" in x]
    assert scans and all("2022" in x and "2020" not in x for x in scans)


def test_stale_fact_rows_before_and_after_publishing(spark, small_dir):
    silver = gold.silver(spark, small_dir).count()
    before = gold.stale_fact_rows(spark, small_dir, "gold_stale_test")
    assert before.groupBy().sum("silver_rows", "fact_rows").first()[:] == (silver, 0)
    gold.publish_trade_fact(spark, small_dir, "gold_stale_test")
    assert gold.stale_fact_rows(spark, small_dir, "gold_stale_test").collect() == []


def test_releases_name_added_removed_and_changed_flows(spark):
    t = lambda y: dt.datetime(y, 1, 1)
    raw = R.trade(spark, [
        (2020, 1, 2, 854110, 5.0, 1.0, "a", t(2021)), (2020, 1, 2, 854110, 6.0, 1.0, "b", t(2023)),
        (2020, 1, 3, 854110, 5.0, 1.0, "a", t(2021)), (2020, 1, 3, 854110, 0.0, 1.0, "b", t(2023)),
        (2020, 1, 4, 854110, 5.0, 1.0, "b", t(2023)),
        (2020, 1, 5, 854110, 5.0, 1.0, "a", t(2021)), (2020, 1, 5, 854110, 5.0, 2.0, "b", t(2023)),
        (2020, 1, 6, 10121, 5.0, 1.0, "b", t(2023))])
    got = {tuple(r)[2:] for r in diff_releases(raw, "2022-01-01 00:00:00").collect()}
    assert got == {(2, "854110", "changed", 5000.0, 6000.0), (3, "854110", "removed", 5000.0, None),
                   (4, "854110", "added", None, 5000.0)}
    assert diff_releases(raw, "2024-01-01 00:00:00").collect() == []


def test_links_of_spans_are_close_and_small_ones_exact(spark, tmp_path):
    rng = random.Random(3)
    rows = [(y, 1, rng.randrange(300), rng.randrange(900), 1.0) for y in (2019, 2020, 2022) for _ in range(9000)]
    rows += [(y, 2, rng.randrange(9), rng.randrange(9), 1.0) for y in (2019, 2022) for _ in range(60)]
    rows += [(2020, 3, 1, 1, 0.0), (2020, 3, 1, 2, None), (2020, 3, 1, 3, float("nan"))]
    link_summaries(R.trade(spark, rows + rows[:500])).write.parquet(str(tmp_path / "links"))
    got = {tuple(r)[:3]: r.links_est for r in links_by_span(spark.read.parquet(str(tmp_path / "links"))).collect()}
    true = {}
    for a, b in ((a, b) for a in (2019, 2020, 2022) for b in (2019, 2020, 2022) if a <= b):
        for exporter in (1, 2):
            links = {r[2:4] for r in rows if r[1] == exporter and a <= r[0] <= b}
            if links:
                true[exporter, a, b] = len(links)
    assert got.keys() == true.keys()
    for key, n in true.items():
        assert got[key] == n if n <= 100 else got[key] == pytest.approx(n, rel=0.05)
