"""CSV landing, losses passed on, investment beside exports, and documentation drift.

All rows and files are made up for the tests.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tests.rows import companies, countries
from tradelens.jobs import trade
from tradelens.operators.graph import passed_on_losses
from tradelens.plans.lineage import dictionary_drift
from tradelens.plans.outlook import investment_vs_exports
from tradelens.schemas import FINANCIALS, TRADE_CSV
from tradelens.sources.landing import land_csv

SILVER = "year int, exporter_code int, importer_code int, trade_value_usd double"


def test_landing_keeps_values_and_sets_wrong_lines_aside(spark, tmp_path):
    files = tmp_path / "files"
    (files / "2020").mkdir(parents=True)
    (files / "2020" / "a.csv").write_text(
        "t,i,j,k,v,q\n2020,1,2,85410,0.1,\n2020,1,2,85410,0.1,\n2020,1,2,854110,-3.25,NaN\n")
    (files / "b.csv").write_text("t,i,j,k,v,q\n2021,1,2,854110,many,1.0\n2021,1,2,7,0.0,1.5\n2021,1\n")
    for _ in range(2):
        landed = land_csv(spark, str(files), TRADE_CSV, str(tmp_path / "bronze"))
        assert sorted(map(str, map(tuple, landed.rows.collect()))) == [
            "(2020, 1, 2, 85410, 0.1, None)", "(2020, 1, 2, 85410, 0.1, None)",
            "(2020, 1, 2, 854110, -3.25, nan)", "(2021, 1, 2, 7, 0.0, 1.5)"]
        assert {r[0] for r in landed.rejected.collect()} == {"2021,1,2,854110,many,1.0", "2021,1"}
        assert {tuple(r) for r in landed.report.collect()} == {(True, 4), (False, 2)}


def test_landing_refuses_other_headers_and_takes_empty_folders(spark, tmp_path):
    (tmp_path / "swapped").mkdir()
    (tmp_path / "swapped" / "a.csv").write_text("t,j,i,k,v,q\n2020,1,2,854110,0.1,\n")
    with pytest.raises(Exception, match="header"):
        trade.land_trade_csv(spark, str(tmp_path / "swapped")).collect()
    (tmp_path / "none").mkdir()
    assert trade.land_trade_csv(spark, str(tmp_path / "none")).count() == 0


def test_losses_equal_repeated_passing_on():
    rng = np.random.default_rng(5)
    pairs = pd.DataFrame({"exporter_code": rng.integers(0, 30, 200), "importer_code": rng.integers(0, 30, 200),
                          "cents": rng.integers(1, 10 ** 6, 200), "year": 2020}).drop_duplicates(
                              ["exporter_code", "importer_code"])
    exports, imports = (pairs.groupby(c)["cents"].sum().to_dict() for c in ("exporter_code", "importer_code"))
    stopped = min(c for c, v in exports.items() if v == max(exports.values()))
    loss = {c: 0.0 for c in exports.keys() | imports.keys()}
    for _ in range(20_000):
        new = dict.fromkeys(loss, 0.0)
        for row in pairs.itertuples():
            supply = max(exports.get(row.importer_code, 0), imports[row.importer_code])
            new[row.importer_code] += loss[row.exporter_code] * row.cents / supply
        new[stopped] = 1.0
        done = all(abs(new[c] - loss[c]) <= 1e-13 for c in loss)
        loss = new
        if done:
            break
    got = passed_on_losses(pairs).set_index("country_code")["total_loss"].to_dict()
    assert got == pytest.approx(loss, rel=1e-7)


def test_investment_beside_exports(spark):
    fin = spark.createDataFrame([
        ("A", "a", "foundry", 2020, 1.0, None, 3.0, None), ("B", "b", "foundry", 2020, 1.0, None, None, None),
        ("C", "c", "memory", 2020, 1.0, None, 1.0, None), ("D", "d", "memory", 2020, 1.0, None, 9.0, None)],
        FINANCIALS)
    firms = companies(spark, [(t, t.lower(), None, home, None, None, "USD")
                              for t, home in (("A", 1), ("B", 1), ("C", 9), ("D", None))])
    silver = spark.createDataFrame([(2020, 1, 2, 30.0), (2020, 2, 1, 10.0)], SILVER)
    got = {tuple(r) for r in investment_vs_exports(fin, firms, silver, countries(spark)).collect()}
    assert got == {(1, 2020, "Alpha", 2, 3.0, 0.75, 30.0, 0.75), (2, 2020, "Beta", 0, None, None, 10.0, 0.25),
                   (9, 2020, None, 1, 1.0, 0.25, None, None)}


def test_documentation_drift(spark):
    sheet = spark.createDataFrame([
        ("x", "a", "Integer"), ("x", "a", "string"), ("x", "b", "float"), ("x", "gone", "date"), ("x", "c", None),
        ("x", None, "date")], "dataset string, column_name string, data_type string")
    real = StructType.fromDDL("a bigint, b string, c date, d double")
    assert {tuple(r) for r in dictionary_drift(sheet, {"x": real}).collect()} == {
        ("x", "a", True, True, "bigint", True), ("x", "b", True, True, "string", False),
        ("x", "c", True, True, "date", False), ("x", "d", False, True, "double", None),
        ("x", "gone", True, False, None, None)}
