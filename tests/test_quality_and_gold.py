import uuid

from pyspark.sql import functions as F

from tests import rows as R
from tradelens.plans import gold, quality
from tradelens.plans.silver import silver_trade
from tradelens.schemas import SILVER_TRADE


def _silver(spark, rows):
    return silver_trade(R.trade(spark, rows), R.countries(spark))


def test_year_range_passes_only_on_exact_bounds_and_fails_empty(spark):
    ok = _silver(spark, [(2018, 1, 2, 854110, 1.0), (2024, 1, 2, 854110, 1.0)])
    short = _silver(spark, [(2019, 1, 2, 854110, 1.0), (2024, 1, 2, 854110, 1.0)])
    empty = ok.where(F.lit(False))
    assert quality.check_year_range(ok).first().passed is True
    assert quality.check_year_range(short).first().passed is False
    row = quality.check_year_range(empty).first()
    assert row.passed is False and row.observed == ""


def test_coverage_reports_missing_years(spark):
    silver = _silver(spark, [(2018, 1, 2, 854110, 1.0), (2024, 1, 2, 854210, 1.0)])
    got = {r.check: r.observed for r in quality.check_coverage(silver).collect()}
    assert got["coverage:2018"] == "present" and got["coverage:2020"] == "missing"
    assert got["coverage:Integrated Circuits"] == "present"


def test_gate_passes_and_fails(spark):
    good = _silver(spark, [(y, 1, 2, 854110 + (y % 2) * 100, 1.0) for y in range(2018, 2025)])
    report = {r.check: r for r in quality.silver_gate(good, 7).collect()}
    assert all(r.passed for r in report.values()), report
    bad = quality.silver_gate(good.where(F.col("year") != 2020), 7).collect()
    failed = {r.check for r in bad if not r.passed}
    assert failed == {"row_count", "years_covered"}
    assert {r.check: r.observed for r in bad}["years_covered"] == "2020"


def test_failed_gate_publishes_nothing_and_reruns_do_not_double(spark, tmp_path):
    ns = f"gold_{uuid.uuid4().hex[:8]}"
    gold.create_tables(spark, ns, str(tmp_path / ns))
    silver = _silver(spark, [(y, 1, 2, 854110 + (y % 2) * 100, 1.0) for y in range(2018, 2025)])
    failing = quality.silver_gate(silver, 999)
    assert gold.publish_fact(silver, failing, ns) is False
    assert gold.read_fact(spark, ns).count() == 0
    passing = quality.silver_gate(silver, 7)
    for _ in range(2):
        assert gold.publish_fact(silver, passing, ns) is True
    fact = gold.read_fact(spark, ns)
    assert fact.count() == 7 and fact.schema == SILVER_TRADE
    assert gold.publish_fact(silver.where(F.col("year") > 2020), failing, ns) is False
    assert gold.read_fact(spark, ns).count() == 7
    recon = quality.reconcile_by_year(silver, fact).collect()
    assert all(r.passed for r in recon)


def test_dimensions_reload_to_same_counts(spark, tmp_path):
    ns = f"gold_{uuid.uuid4().hex[:8]}"
    gold.create_tables(spark, ns, str(tmp_path / ns))
    countries = R.countries(spark, [(1, "A", "x", "r", True), (1, "B", "y", "r", True)])
    products = spark.createDataFrame([("854110", "d", "u", "H6")],
                                     "hs6_code string, description string, unit string, hs_revision string")
    frames = gold.dimension_frames(spark, countries, products)
    reports = []
    for _ in range(2):
        gold.load_dimensions(spark, ns, frames)
        reports.append(sorted(tuple(r) for r in gold.dimension_report(spark, ns).collect()))
    assert reports[0] == reports[1]
    assert ("dim_country", 2, 1) in reports[0] and ("dim_year", 9, 0) in reports[0]


def test_primary_key_check_counts_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, v string")
    row = quality.check_primary_keys({"t": (df, ["k"])}).first()
    assert row.observed == "duplicates=1;nulls=1" and row.passed is False


def test_schema_check_names_missing_and_extra_columns(spark):
    stored = spark.createDataFrame([(1, "x")], "year int, extra string")
    got = {r.target: (r.observed, r.expected) for r in quality.check_schema(stored, SILVER_TRADE).collect()}
    assert got["year"] == ("int", "int") and got["extra"] == ("string", "absent")
    assert got["hs6_code"] == ("missing", "string")


def test_star_view_keeps_fact_rows(spark):
    silver = _silver(spark, [(2020, 1, 2, 854110, 1.0), (2030, 9, 2, 854110, 2.0)])
    dims = gold.dimension_frames(spark, R.countries(spark, [(1, "A", " x", "r1", True),
                                                            (1, "B", "w", "r2", False)]),
                                 spark.createDataFrame([("854110", " desc ", "u", "H6")],
                                                       "hs6_code string, description string, "
                                                       "unit string, hs_revision string"))
    star = gold.star_trade(silver, dims["dim_country"], dims["dim_product"], dims["dim_year"])
    rows = {r.year: r for r in star.collect()}
    assert len(rows) == 2
    assert rows[2020].exporter_region == "r2" and rows[2020].description == "desc"
    assert rows[2020].covid_impact is True and rows[2030].covid_impact is None


def test_spot_values_pass_fail_or_are_missing(spark):
    from tradelens.plans.quality import check_spot_values
    from tradelens.schemas import FINANCIALS
    # Made-up companies and figures.
    fin = spark.createDataFrame([("AA", "A Co", "fabless", 2024, 5.0, None, 1.5, "USD_billions")], FINANCIALS)
    figures = [("AA", 2024, "revenue_b", 5.0005), ("AA", 2024, "capex_b", 1.6), ("AA", 2024, "rd_spend_b", 1.0),
               ("BB", 2024, "revenue_b", 1.0)]
    got = {(r.ticker, r.measure): (r.observed, r.passed) for r in check_spot_values(fin, figures).collect()}
    assert got == {("AA", "revenue_b"): (5.0, True), ("AA", "capex_b"): (1.5, False),
                   ("AA", "rd_spend_b"): (None, False), ("BB", "revenue_b"): (None, False)}
    assert check_spot_values(fin, []).collect() == []
