import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradelens.jobs import financials, trade
from tradelens.sources.tables import read_table


def test_bronze_holds_exactly_the_raw_rows(spark, small_dir, tmp_path):
    profile = {r.year: r for r in trade.ingest_raw_trade(spark, small_dir).collect()}
    raw = read_table(spark, small_dir, "trade_flows")
    total = profile.pop(None)
    assert total.rows == raw.count() == sum(r.rows for r in profile.values())
    assert total.files == raw.select("src_file").distinct().count()


def test_a_wrong_type_fails_the_declared_schema_load(spark, tmp_path):
    # A made-up landed file whose award_id is text instead of a number.
    table = pa.table({"award_id": ["x1"], "company": ["Acme"]})
    pq.write_table(table, tmp_path / "subsidy_awards.parquet")
    with pytest.raises(Exception):
        read_table(spark, str(tmp_path), "subsidy_awards").collect()


def test_financials_export_reports_dropped_rows(spark, medium_dir, tmp_path):
    path = financials.export_financials(spark, medium_dir, str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "drop_report")).first()
    exported = spark.read.option("header", True).csv(path)
    assert exported.count() == report.rows_built - report.dropped_all_null
    assert report.dropped_all_null > 0
    rows = [(r.ticker, int(r.fiscal_year)) for r in exported.collect()]
    assert rows == sorted(rows)


def test_headed_csv_scan_with_and_without_schema(spark, tmp_path):
    folder = tmp_path / "raw"
    folder.mkdir()
    # Made-up annual trade files in the landed layout.
    (folder / "y2019.csv").write_text("t,i,j,k,v,q\n2019,4,8,854110,1.5,\n")
    (folder / "y2020.csv").write_text("t,i,j,k,v,q\n2020,4,8,85410,2.0,3.0\n")
    from tradelens.sources.tables import scan_csv
    inferred = scan_csv(spark, str(folder))
    assert dict(inferred.dtypes)["k"] == "int" and inferred.count() == 2
    typed = scan_csv(spark, str(folder), schema="t int, i int, j int, k string, v double, q double")
    assert sorted(r.k for r in typed.collect()) == ["85410", "854110"]


def test_lookup_table_and_schema_description(spark):
    from tradelens.sources.tables import describe_schema, lookup_table
    rates = lookup_table(spark, [("USD", 1.0), ("KRW", 1300.0)], "currency string, units_per_usd double")
    rows = [tuple(r) for r in describe_schema(rates).collect()]
    assert rows == [(1, "currency", "string"), (2, "units_per_usd", "double")]


def test_command_line_prints_a_job(small_dir):
    import os
    import subprocess
    import sys
    env = dict(os.environ)
    out = subprocess.run([sys.executable, "-m", "tradelens", "top_named_exporters", small_dir,
                          "--rows", "5", "--cores", "2"],
                         capture_output=True, text=True, timeout=300, env=env,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert out.returncode == 0, out.stderr[-2000:]
    assert "exporter_name" in out.stdout and "total_export_usd" in out.stdout


def test_stored_silver_schema_lists_every_declared_column(spark, small_dir):
    from tradelens.schemas import SILVER_TRADE
    rows = trade.describe_silver_schema(spark, small_dir).collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert {(r.column_name, r.data_type) for r in rows} == {
        (f.name, f.dataType.simpleString()) for f in SILVER_TRADE.fields}
    assert rows[-1].column_name == "year"
