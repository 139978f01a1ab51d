"""Streams that keep their own state: totals that move by changes, and histories."""

import datetime as dt
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import rows as R
from tradelens.jobs import gold
from tradelens.operators.versions import read_if_present
from tradelens.schemas import TRADE_FLOWS

T = lambda y, m=1, d=1: dt.datetime(y, m, d)


def _land(df, base, name):
    (base / "trade_flows.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), base / "trade_flows.parquet" / f"{name}.parquet")


def _history(spark, base, folder):
    key = ["year", "exporter_code", "importer_code", "product_code", "version_no"]
    return [tuple(map(str, r)) for r in gold.stream_flow_history(spark, str(base), str(folder)).orderBy(*key).collect()]


def test_a_revision_writes_only_its_exporters_change(spark, tmp_path):
    R.countries(spark).write.parquet(str(tmp_path / "countries.parquet"))
    _land(R.trade(spark, [(2020, 1, 2, 854110, 5.0, 1.0, "a", T(2021)), (2020, 1, 3, 854110, 6.0, 1.0, "a", T(2021)),
                          (2020, 2, 3, 854231, 9.0, 1.0, "a", T(2021)), (2020, 2, 3, 10121, 9.0, 1.0, "a", T(2021))]),
          tmp_path, "one")
    folder = str(tmp_path / "kept")
    totals = lambda: {(r.exporter_code, r.exporter_name, r.flows, r.total_usd)
                      for r in gold.stream_exporter_totals(spark, str(tmp_path), folder).collect()}
    assert totals() == {(1, "Alpha", 2, 11000.0), (2, "Beta", 1, 9000.0)}
    # One value is raised and one withdrawn; an old landing of a third flow arrives late and changes nothing.
    _land(R.trade(spark, [(2020, 1, 2, 854110, 7.5, 1.0, "b", T(2022)), (2020, 1, 3, 854110, None, 1.0, "b", T(2022)),
                          (2020, 2, 3, 854231, 1.0, 1.0, "0", T(2019))]), tmp_path, "two")
    assert totals() == {(1, "Alpha", 1, 7500.0), (2, "Beta", 1, 9000.0)}
    written = spark.read.parquet(f"{folder}/rows").groupBy("exporter_code").agg(F.count("*"), F.sum("cents")).collect()
    by_exporter = {r[0]: (r[1], r[2]) for r in written}
    assert by_exporter[2] == (1, 900_000)  # nothing was written again for the exporter without a change
    assert by_exporter[1][1] == 750_000
    assert totals() == {(1, "Alpha", 1, 7500.0), (2, "Beta", 1, 9000.0)}


def test_history_is_the_same_in_any_order_with_repeats_and_restarts(spark, tmp_path):
    nan = float("nan")
    landed = [(2020, 1, 2, 854110, 5.0, 1.0, "a", T(2021)), (2020, 1, 2, 854110, 6.0, 1.0, "b", T(2022)),
              (2020, 1, 2, 854110, None, 1.0, "b", T(2022)), (2020, 1, 2, 854110, nan, 1.0, "b", T(2022)),
              (2020, 1, 2, 854110, 6.0, None, "b", T(2022)), (2020, 1, 2, 854110, 4.0, 1.0, "c", T(2020, 6)),
              (2021, 1, 2, 10121, 1.0, 1.0, "a", T(2021))]
    _land(R.trade(spark, landed), tmp_path / "whole", "all")
    whole = _history(spark, tmp_path / "whole", tmp_path / "whole-log")
    values = [(r[4], r[5], r[6], r[8][:7], r[9][:7]) for r in whole if r[0] == "2020"]
    assert values == [("1", "4.0", "1.0", "2020-06", "2021-01"), ("2", "5.0", "1.0", "2021-01", "2022-01"),
                      ("3", "None", "1.0", "2022-01", "2022-01"), ("4", "6.0", "None", "2022-01", "2022-01"),
                      ("5", "6.0", "1.0", "2022-01", "2022-01"), ("6", "nan", "1.0", "2022-01", "None")]
    mixed = landed * 2
    random.Random(1).shuffle(mixed)
    for n in range(0, len(mixed), 5):  # the stream is started again for each part
        _land(R.trade(spark, mixed[n:n + 5]), tmp_path / "parts", f"part{n}")
        parts = _history(spark, tmp_path / "parts", tmp_path / "parts-log")
    assert parts == whole
    assert read_if_present(spark, str(tmp_path / "parts-log" / "rows"), TRADE_FLOWS).count() == len(landed)


def test_the_log_alone_tells_repeats(spark, tmp_path):
    first = [(2020, 1, 2, 854110, 5.0, 1.0, "a", T(2021)), (2020, 1, 2, 854110, None, float("nan"), "a", T(2021)),
             (2021, 1, 2, 854110, 5.0, 1.0, "a", None)]
    _land(R.trade(spark, first), tmp_path, "one")
    _history(spark, tmp_path, tmp_path / "log")
    late = [(2020, 1, 2, 854110, 4.0, 1.0, "a", T(2019)), (2021, 1, 2, 854110, 5.0, 1.0, "b", None)]
    _land(R.trade(spark, first + late + late), tmp_path, "two")
    assert len(_history(spark, tmp_path, tmp_path / "log")) == len(first + late)
    assert read_if_present(spark, str(tmp_path / "log" / "rows"), TRADE_FLOWS).count() == len(first + late)
    assert not (tmp_path / "log" / "progress" / "state").exists()  # a state of all rows would be a second, slower log
