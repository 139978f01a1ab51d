import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import rows as R
from tests.plans import plan_text
from tradelens.plans.raw import latest_of_flow
from tradelens.plans.revisions import flow_table, read_current_flows
from tradelens.streaming import trade_stream
from tradelens.streaming.trade_stream import landed_trade, merge_stream, run_to_end

T = dt.datetime


def _batches(spark):
    first = R.trade(spark, [
        (2020, 1, 2, 854110, 1.0, 1.0, "f_r1.csv", T(2021, 1, 1)),
        (2020, 1, 2, 854110, 1.0, 1.0, "f_r1.csv", T(2021, 1, 1)),
        (2020, 1, 3, 854110, None, 1.0, "f_r1.csv", T(2021, 1, 1)),
        (2021, 1, 2, 854110, 5.0, 1.0, "g_r1.csv", T(2022, 1, 1)),
    ])
    second = R.trade(spark, [
        (2020, 1, 2, 854110, 2.0, 1.0, "f_r2.csv", T(2023, 1, 1)),
        (2020, 1, 3, 854110, float("nan"), 1.0, "f_r2.csv", T(2021, 1, 1)),
        (2020, 1, 3, 854110, 7.0, 1.0, "f_r1.csv", T(2021, 1, 1)),
    ])
    return first, second


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


def test_merge_order_and_reapply_do_not_matter(spark, tmp_path):
    first, second = _batches(spark)
    a = flow_table(spark, str(tmp_path / "a"))
    a.merge(first)
    a.merge(second)
    b = flow_table(spark, str(tmp_path / "b"))
    b.merge(second)
    b.merge(first)
    b.merge(second)
    b.merge(first)
    assert _rows(read_current_flows(a)) == _rows(read_current_flows(b))
    got = {(r.year, r.importer_code): (r.value_k_usd, r.src_file, r.versions)
           for r in read_current_flows(a).collect()}
    assert got[(2020, 2)] == (2.0, "f_r2.csv", 2)
    # Same landing time: the larger file name wins, then NaN above numbers, null lowest.
    value, src, versions = got[(2020, 3)]
    assert src == "f_r2.csv" and value != value and versions == 3
    assert got[(2021, 2)] == (5.0, "g_r1.csv", 1)


def test_merge_matches_whole_table_reduction(spark, tmp_path):
    first, second = _batches(spark)
    table = flow_table(spark, str(tmp_path / "t"))
    table.merge(first.unionByName(second))
    whole = latest_of_flow(first.unionByName(second))
    assert len(_rows(whole)) == len(_rows(read_current_flows(table)))


def _land(df, folder: Path, name: str):
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), folder / f"{name}.parquet")


def test_stream_survives_restart_and_equals_batch_merge(spark, medium_dir, tmp_path):
    raw = spark.read.parquet(f"{medium_dir}/trade_flows.parquet")
    files = [r[0] for r in raw.select("src_file").distinct().orderBy("src_file").collect()]
    landing = tmp_path / "landing"
    half = len(files) // 2
    for name in files[:half]:
        _land(raw.where(F.col("src_file") == name), landing, name)
    streamed = flow_table(spark, str(tmp_path / "streamed"))
    checkpoint = str(tmp_path / "checkpoint")
    run_to_end(merge_stream(landed_trade(spark, str(landing), files_per_batch=3), streamed, checkpoint))
    for name in files[half:]:
        _land(raw.where(F.col("src_file") == name), landing, name)
    # A restart resumes from the checkpoint and picks up only the new files.
    run_to_end(merge_stream(landed_trade(spark, str(landing), files_per_batch=3), streamed, checkpoint))
    run_to_end(merge_stream(landed_trade(spark, str(landing), files_per_batch=3), streamed, checkpoint))
    batch = flow_table(spark, str(tmp_path / "batch"))
    batch.merge(raw)
    assert _rows(read_current_flows(streamed)) == _rows(read_current_flows(batch))


def test_statement_merge_keeps_latest_fetch_in_any_order(spark, tmp_path):
    import datetime as dt
    from tradelens.plans.revisions import read_current_lines, statement_table
    d = dt.date(2024, 12, 31)
    first = R.statement_lines(spark, [
        ("T1", d, "income", "Total Revenue", 1.0, T(2025, 1, 1)),
        ("T1", d, "income", "Total Revenue", 1.0, T(2025, 1, 1)),
        ("T1", dt.date(2023, 12, 31), "income", "Total Revenue", None, T(2024, 1, 1)),
    ])
    second = R.statement_lines(spark, [("T1", d, "income", "Total Revenue", float("nan"), T(2025, 3, 1))])
    a = statement_table(spark, str(tmp_path / "a"))
    a.merge(first)
    a.merge(second)
    b = statement_table(spark, str(tmp_path / "b"))
    b.merge(second)
    b.merge(first)
    b.merge(second)
    assert _rows(read_current_lines(a)) == _rows(read_current_lines(b))
    got = {r.period_end: (r.amount, r.fetches) for r in read_current_lines(a).collect()}
    assert got[d][0] != got[d][0] and got[d][1] == 2
    assert got[dt.date(2023, 12, 31)] == (None, 1)


def test_stream_job_reads_a_landed_folder(spark, small_dir, tmp_path):
    from tradelens.jobs import gold
    raw = spark.read.parquet(f"{small_dir}/trade_flows.parquet")
    raw.repartition(3).write.parquet(str(tmp_path / "trade_flows.parquet"))
    streamed = gold.stream_trade_ingest(spark, str(tmp_path))
    batch = gold.upsert_trade_revisions(spark, small_dir)
    assert _rows(streamed) == _rows(batch)


def test_large_batch_path_gives_the_same_table(spark, tmp_path):
    first, second = _batches(spark)
    small = flow_table(spark, str(tmp_path / "small"))
    large = flow_table(spark, str(tmp_path / "large"))
    large.batch_broadcast_rows = 0
    for table in (small, large):
        table.merge(first)
        table.merge(second)
        table.merge(first)
    assert _rows(read_current_flows(small)) == _rows(read_current_flows(large))


def test_stream_totals_and_tables_go_on_from_an_earlier_call(spark, tmp_path):
    from tradelens.jobs import gold
    base, folder = f"file://{tmp_path}/in", f"file://{tmp_path}/kept"
    R.countries(spark).write.parquet(f"{base}/countries.parquet")
    landing = tmp_path / "in" / "trade_flows.parquet"
    first = R.trade(spark, [(2020, 1, 2, 854110, 5.0, 1.0, "a", T(2021, 1, 1)),
                            (2021, 1, 2, 854110, 7.0, 1.0, "b", T(2022, 1, 1))])
    _land(first, landing, "one")
    totals = lambda: {(r.year, r.total_usd) for r in gold.stream_exporter_totals(spark, base, folder).collect()}
    assert totals() == {(2020, 5000.0), (2021, 7000.0)}
    # The only flow of 2020 is withdrawn, so its year has no total any more.
    _land(R.trade(spark, [(2020, 1, 2, 854110, 0.0, 1.0, "c", T(2023, 1, 1))]), landing, "two")
    assert totals() == {(2021, 7000.0)}
    assert totals() == {(2021, 7000.0)}
    merged = _rows(gold.upsert_trade_revisions(spark, base, f"{folder}/merged"))
    again = _rows(gold.upsert_trade_revisions(spark, base, f"{folder}/merged"))
    assert len(merged) == 2 and merged == again


def test_empty_landing_gives_empty_tables(spark, tmp_path):
    from tradelens.jobs import gold
    R.countries(spark).write.parquet(str(tmp_path / "countries.parquet"))
    _land(R.trade(spark, [(2020, 1, 2, 854110, 5.0)]).where("false"), tmp_path / "trade_flows.parquet", "none")
    for job in (gold.upsert_trade_revisions, gold.stream_trade_ingest, gold.stream_exporter_totals):
        assert job(spark, str(tmp_path)).collect() == []


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    def batches(name):
        sizes = []
        query = (trade_stream.landed_trade(spark, str(tmp_path / "landing")).writeStream
                 .foreachBatch(lambda batch, _: sizes.append(batch.count()))
                 .option("checkpointLocation", str(tmp_path / name)).trigger(availableNow=True).start())
        run_to_end(query)
        return sizes

    for n in range(3):
        R.trade(spark, [(2020, 1, 2 + n, 854110, 5.0, 1.0, "a", T(2021, 1, 1))]).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "landing"))
    assert batches("together") == [3]
    monkeypatch.setattr(trade_stream, "BATCH_BYTES", 1)  # a file that is larger than a batch is taken alone
    assert batches("alone") == [1, 1, 1]


def test_first_load_joins_nothing(spark, tmp_path):
    flows = flow_table(spark, str(tmp_path))
    rows = R.trade(spark, [(2020, 1, 2, 854110, 5.0, 1.0, "a", T(2021, 1, 1))])
    assert "Join" not in plan_text(flows._unseen(rows, flows.versions()))
    flows.merge(rows)
    assert flows._unseen(rows, flows.versions()).isEmpty()


def test_first_load_keeps_no_copy_of_its_rows(spark, tmp_path):
    flows = flow_table(spark, str(tmp_path))
    cached = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    before, during, reduce = cached(), [], flows.reduce

    def watched(rows):
        during.append(cached() - before)
        return reduce(rows)

    flows.reduce = watched
    first, second = _batches(spark)
    flows.merge(first)
    assert during == [set()]
    flows.merge(second)  # is compared with what is stored, so it is read several times
    assert len(during[1]) == 1 and not cached() - before


def test_first_load_that_broke_off_is_finished_by_the_next(spark, tmp_path):
    first, _ = _batches(spark)
    flows, whole = flow_table(spark, str(tmp_path / "broken")), flow_table(spark, str(tmp_path / "whole"))

    def broken(rows):
        raise RuntimeError("stopped")

    reduce, flows.reduce = flows.reduce, broken
    with pytest.raises(RuntimeError, match="stopped"):
        flows.merge(first)
    flows.reduce = reduce
    flows.merge(first)
    whole.merge(first)
    assert flows.versions().count() == 3
    assert _rows(read_current_flows(flows)) == _rows(read_current_flows(whole))


def test_rows_without_a_year_have_no_current_row(spark, tmp_path):
    rows = R.trade(spark, [(None, 1, 2, 854110, 5.0, 1.0, "a", T(2021, 1, 1)),
                           (2020, None, None, None, None, None, None, None),
                           (2020, None, None, None, None, None, None, None)])
    later = R.trade(spark, [(2021, 1, 2, 854110, 5.0, 1.0, "a", T(2021, 1, 1))])
    at_once, after = flow_table(spark, str(tmp_path / "at_once")), flow_table(spark, str(tmp_path / "after"))
    at_once.merge(rows)
    after.merge(later)
    after.merge(rows)
    expected = (2020, None, None, None, None, None, None, None, 1)
    assert _rows(read_current_flows(at_once)) == [expected]
    assert _rows(read_current_flows(after).where("year = 2020")) == [expected]
    assert _rows(read_current_flows(after).select("year")) == [(2020,), (2021,)]


def test_loads_leave_no_shuffle_files(spark, tmp_path):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in manager.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    rows, _ = _batches(spark)
    _land(rows, tmp_path / "landing", "one")
    before = shuffled()
    flow_table(spark, str(tmp_path / "merged")).merge(rows)
    assert not shuffled() - before
    run_to_end(merge_stream(landed_trade(spark, str(tmp_path / "landing")), flow_table(spark, str(tmp_path / "streamed")),
                            str(tmp_path / "checkpoint")))
    assert not shuffled() - before
