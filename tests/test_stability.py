"""Fragility, breaks, releases, key search and the award sheet."""

import datetime as dt
import itertools
import math
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import rows as R
from tradelens.jobs import awards, gold
from tradelens.jobs.common import silver, table
from tradelens.plans.snapshots import publish_release, release_rows
from tradelens.plans.stability import export_breaks, level_runs, supply_fragility_trend
from tradelens.schemas import SUBSIDY_AWARDS
from tradelens.sources.sinks import write_csv


def test_fragility_by_hand(spark):
    rows = [(2020, 1, 9, "854110", 60.0), (2020, 2, 9, "854110", 20.0), (2020, 2, 8, "854231", 10.0),
            (2020, 3, 8, "854231", 10.0), (2021, 1, 9, "854110", 1.0), (2023, 1, 9, "854110", 1.0)]
    trade = spark.createDataFrame(rows, "year int, exporter_code int, importer_code int, hs6_code string, trade_value_usd double")
    got = {r.year: r for r in supply_fragility_trend(trade).collect()}
    first = got[2020]
    assert first.exporter_hhi == pytest.approx(10000 * (0.36 + 0.09 + 0.01)) and first.hhi_change is None
    assert (first.top_share, first.exporters_for_80, first.dependent_importers, first.importers) == (0.6, 2, 1, 2)
    assert first.single_source_share == 0.0
    assert got[2021].hhi_change == pytest.approx(5400) and got[2021].single_source_share == 1.0
    assert got[2023].hhi_change is None


def test_runs_equal_trying_every_cut():
    rng = random.Random(6)
    for _ in range(200):
        values = [rng.choice([0.0, 0.5, 1.0, 3.0]) + rng.choice([0, 0.1]) for _ in range(rng.randint(1, 7))]
        def cost(cuts):
            runs = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
            return round(sum((x - sum(r) / len(r)) ** 2 for r in runs for x in r) + 0.5 * (len(cuts) - 1), 9)
        tried = [[0, *c] for n in range(len(values)) for c in itertools.combinations(range(1, len(values)), n)]
        best = min(tried, key=lambda c: (cost(c), len(c), c))
        assert [a for a, _ in level_runs(values, 0.5)] == best


def test_planted_break_meets_its_event(spark):
    rows = [(y, 7, 1, "854110", 100.0 if y < 2020 else 900.0) for y in (2018, 2019, 2020, 2021)]
    trade = spark.createDataFrame(rows, "year int, exporter_code int, importer_code int, hs6_code string, trade_value_usd double")
    got = [tuple(r) for r in export_breaks(trade, 0.5).orderBy("run_no").collect()]
    assert got == [(7, 1, 2018, 2019, 100.0, []), (7, 2, 2020, 2021, 900.0, ["covid_impact"])]


def test_broken_off_release_leaves_the_last_one(spark, small_dir, tmp_path):
    raw = table(spark, small_dir, "trade_flows")
    spark.sql(f"CREATE DATABASE releases_test LOCATION '{tmp_path}/db'")
    publish_release(release_rows(raw, 2021), "releases_test", "2021", f"{tmp_path}/2021")
    before = spark.table("releases_test.fact_current").count()
    assert before > 0
    broken = release_rows(raw, 2023).withColumn("trade_value_usd", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(PySparkException):
        publish_release(broken, "releases_test", "2023", f"{tmp_path}/2023-broken")
    assert spark.table("releases_test.fact_current").count() == before
    publish_release(release_rows(raw, 2023), "releases_test", "2023", f"{tmp_path}/2023")
    assert spark.table("releases_test.fact_current").count() != before
    assert spark.table("releases_test.fact_2021").count() == before


def test_publishing_again_changes_nothing(spark, small_dir):
    once = sorted(gold.publish_fact_snapshots(spark, small_dir, "releases_again").collect())
    assert once and sorted(gold.publish_fact_snapshots(spark, small_dir, "releases_again").collect()) == once


def test_award_sheet_keeps_its_text(spark, tmp_path):
    """The awards are made up."""
    d = dt.date(2024, 2, 29)
    rows = [(1, 'A, "B" & Söhne\nInc', " TX / AZ ", None, "fab", 0.1 + 0.2, math.nan, "final", d, None, 2030, 'x\r\ny "" \\" z'),
            (1, 'A, "B" & Söhne\nInc', " TX / AZ ", None, "fab", 1e-17, None, "final", None, d, None, "\ttab "),
            (2, "\\", "#", "NULL", "", 5.0, 0.0, "null", d, d, 2031, "'")]
    write_csv(R.awards(spark, rows), str(tmp_path / "sheet"))
    for _ in range(2):  # landing again doesn't double the rows
        got = awards.land_awards_csv(spark, str(tmp_path / "sheet"), str(tmp_path / "landed"))
    expected = [tuple(None if x == "" else x for x in r) for r in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))
    assert got.schema == SUBSIDY_AWARDS
    (tmp_path / "bad.csv").write_text(",".join(SUBSIDY_AWARDS.names) + "\nx" + "," * 11 + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        awards.land_awards_csv(spark, str(tmp_path / "bad.csv"), str(tmp_path / "other"))
