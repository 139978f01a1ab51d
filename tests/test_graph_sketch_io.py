import datetime as dt
import math
import os
from collections import deque

import numpy as np
from pyspark.sql import functions as F

from tests import rows as R
from tradelens.jobs.common import raw_trade, silver
from tradelens.operators.graph import hop_distances, pagerank_scores
from tradelens.plans import outlook, raw as rawplans, trade as tradeplans
from tradelens.plans.refresh import refresh_years, touched_years
from tradelens.plans.silver import read_silver, silver_trade
from tradelens.schemas import SUBSIDY_AWARDS
from tradelens.sources.sinks import write_csv, write_partitioned
from tradelens.sources.tables import load_typed_csv


def dense_pagerank(edges, nodes, d=0.85):
    n = len(nodes)
    pos = {x: i for i, x in enumerate(nodes)}
    m = np.zeros((n, n))
    out = np.zeros(n)
    for s, t, w in edges:
        m[pos[t], pos[s]] += w
        out[pos[s]] += w
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] > 0 else 1.0 / n
    return np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))


def test_pagerank_matches_dense_solve_with_dangling_nodes():
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (4, 3, 2.0), (1, 3, 0.5)]
    nodes = np.array([1, 2, 3, 4])
    src, dst, w = (np.array(c) for c in zip(*edges))
    got = pagerank_scores(src, dst, w, nodes)
    want = dense_pagerank(edges, nodes.tolist())
    assert np.allclose(got, want, rtol=1e-9, atol=0)
    assert math.isclose(got.sum(), 1.0, rel_tol=1e-12)


def test_hops_match_python_bfs(spark):
    edges = [(1, 2), (2, 3), (3, 1), (3, 4), (5, 6), (4, 7), (7, 8), (8, 9), (9, 10), (10, 11)]
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r.node: r.hops for r in hop_distances(df, spark.createDataFrame([(1,)], "node int")).collect()}
    want, queue = {1: 0}, deque([1])
    while queue:
        x = queue.popleft()
        for a, b in edges:
            if a == x and b not in want:
                want[b] = want[x] + 1
                queue.append(b)
    assert got == want


def test_partner_counts_are_exact(spark, medium_dir):
    raw = raw_trade(spark, medium_dir)
    est = rawplans.approx_partner_counts(raw)
    exact = rawplans.exporter_product_diversity(raw)
    rows = est.join(exact, ["exporter_code", "year"]).collect()
    assert len(rows) == exact.count() == est.count()
    assert all(r.partners_est == r.partners and r.products_est == r.products for r in rows)


def test_quantiles_rank_error(spark, medium_dir):
    s = silver(spark, medium_dir)
    q = {(r.year, r.semiconductor_category): r for r in tradeplans.value_quantiles(s).collect()}
    values = {}
    for r in s.select("year", "semiconductor_category", "trade_value_usd").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[key].n == n
        for p, got in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_heavy_hitters_are_the_exact_top_pairs(spark, small_dir):
    s = silver(spark, small_dir)
    top = tradeplans.heavy_hitter_pairs(s, k=20).collect()
    totals = sorted(((-r.t, r.exporter_code, r.importer_code) for r in
                     s.groupBy("exporter_code", "importer_code")
                      .agg(F.sum("trade_value_usd").alias("t")).collect()))[:20]
    assert [(r.exporter_code, r.importer_code) for r in top] == [(e, i) for _, e, i in totals]


def test_awards_csv_round_trip_keeps_quotes_blank_lines_and_empty_dates(spark, tmp_path):
    src = tmp_path / "awards.csv"
    # Made-up award rows: a quoted comma, a doubled quote, a blank line and an empty date.
    src.write_text(
        "award_id,company,state,city,chips_type,announced_amount_b,finalized_amount_b,status,"
        "date_proposed,date_finalized,expected_completion,notes\n"
        '1,"Acme, Inc.",AA,"X",logic,1.5,1.0,finalized,2024-01-02,,2026,"said ""soon"""\n'
        "\n"
        "2,Beta,BB,Y,memory,0.5,0,proposed,,,2027,\n")
    df = load_typed_csv(spark, str(src), SUBSIDY_AWARDS)
    rows = {r.award_id: r for r in df.collect()}
    assert rows[1].company == "Acme, Inc." and rows[1].notes == 'said "soon"'
    assert rows[1].date_finalized is None and rows[1].date_proposed == dt.date(2024, 1, 2)
    assert len(rows) == 2
    out = tmp_path / "export"
    write_csv(df, str(out), order_by=["award_id"])
    back = load_typed_csv(spark, str(out), SUBSIDY_AWARDS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_refresh_replaces_only_touched_years(spark, tmp_path):
    t = dt.datetime
    raw = R.trade(spark, [
        (2019, 1, 2, 854110, 1.0, 1.0, "a", t(2020, 1, 1)),
        (2020, 1, 2, 854110, 2.0, 1.0, "b", t(2021, 1, 1)),
        (2020, 1, 3, 854110, 3.0, 1.0, "c", t(2023, 1, 1)),
        (2021, 1, 3, 854110, 4.0, 1.0, "d", t(2023, 2, 1)),
    ])
    countries = R.countries(spark)
    path = str(tmp_path / "silver")
    since = "2022-01-01 00:00:00"
    early = raw.where(F.col("loaded_at") <= F.lit(since).cast("timestamp_ntz"))
    write_partitioned(silver_trade(early, countries), path, ["year"], replace="all")
    kept = {p.name: os.stat(p).st_mtime_ns for p in (tmp_path / "silver" / "year=2019").iterdir()}
    years = touched_years(raw, since)
    assert sorted(r.t for r in years.collect()) == [2020, 2021]
    refresh_years(raw, countries, path, years)
    after = {p.name: os.stat(p).st_mtime_ns for p in (tmp_path / "silver" / "year=2019").iterdir()}
    assert kept == after
    got = sorted((r.year, r.trade_value_usd) for r in read_silver(spark, path).collect())
    want = sorted((r.year, r.trade_value_usd) for r in silver_trade(raw, countries).collect())
    assert got == want


def test_linear_history_forecasts_its_next_point(spark):
    yearly = spark.createDataFrame(
        [(1, y, 100.0 + 10 * (y - 2018)) for y in range(2018, 2024)]
        + [(2, 2022, 50.0), (2, 2023, 70.0)]
        + [(3, y, 100.0 - 40 * (y - 2018)) for y in range(2018, 2021)]
        + [(4, y, 10.0 * (y - 2017)) for y in range(2018, 2022)],
        "exporter_code int, year int, total_usd double")
    got = {r.exporter_code: r for r in outlook.forecast_exports(yearly).collect()}
    assert math.isclose(got[1].forecast_usd, 160.0) and got[1].method == "linear_trend"
    assert got[2].forecast_usd == 70.0 and got[2].method == "last_value"
    assert got[3].forecast_usd == 0.0
    # An exporter that stopped earlier is forecast for the same year as the others.
    assert {r.forecast_year for r in got.values()} == {2024} and math.isclose(got[4].forecast_usd, 70.0)
    back = {r.exporter_code: r.abs_pct_error
            for r in outlook.forecast_backtest(yearly, 2023).collect()}
    assert math.isclose(back[1], 0.0, abs_tol=1e-9)
