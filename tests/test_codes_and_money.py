import pytest

from tradelens.functions.codes import classify_by_prefix, code_has_prefix, prefix_range, six_digit_code
from tradelens.functions.money import exact_total, positive_number, zero_to_null
from tradelens.functions.text import split_list
from tradelens.functions.years import year_dimension


def test_prefix_ranges():
    assert prefix_range("8541") == (854100, 854199)
    assert prefix_range("01") == (10000, 19999)
    with pytest.raises(ValueError):
        prefix_range("8x")


def test_six_digit_filter_does_not_match_lost_leading_zero(spark):
    df = spark.createDataFrame([(854110,), (854299,), (854300,), (85410,), (None,), (10121,)], "k int")
    rows = df.select("k", six_digit_code("k").alias("hs6"),
                     code_has_prefix("k", ["8541", "8542"]).alias("semi"),
                     code_has_prefix("k", ["01"]).alias("ch01")).collect()
    got = {r.k: (r.hs6, r.semi, r.ch01) for r in rows}
    assert got[854110] == ("854110", True, False)
    assert got[854299] == ("854299", True, False)
    assert got[854300][1] is False
    assert got[85410] == ("085410", False, False)
    assert got[10121] == ("010121", False, True)
    assert got[None] == (None, None, None)


def test_seven_digit_code_is_not_cut(spark):
    df = spark.createDataFrame([(1234567,)], "k int")
    assert df.select(six_digit_code("k")).first()[0] == "1234567"


def test_classification_defaults_to_other(spark):
    df = spark.createDataFrame([("280410",), (None,), ("854210",)], "c string")
    got = [r[0] for r in df.select(classify_by_prefix("c")).collect()]
    assert got == ["Other", "Other", "Integrated Circuits"]


def test_positive_number_excludes_nan_and_null(spark):
    df = spark.createDataFrame([(1.5,), (0.0,), (-1.0,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(positive_number("v")).collect()] == [True, False, False, False, False]


def test_zero_and_nan_become_null(spark):
    df = spark.createDataFrame([(0.0,), (float("nan"),), (2.0,)], "v double")
    assert [r[0] for r in df.select(zero_to_null("v")).collect()] == [None, None, 2.0]


def test_exact_total_is_order_independent(spark):
    values = [0.1, 0.2, 0.3] * 1000
    df = spark.createDataFrame([(v,) for v in values], "v double")
    a = df.repartition(7).agg(exact_total("v", 2)).first()[0]
    b = df.repartition(1).agg(exact_total("v", 2)).first()[0]
    assert a == b == 600.0


def test_split_list_trims_and_drops_empty_pieces(spark):
    df = spark.createDataFrame([("AA / BB/ /CC",), ("TBD",), (None,)], "s string")
    got = [r[0] for r in df.select(split_list("s", "/")).collect()]
    assert got == [["AA", "BB", "CC"], ["TBD"], None]


def test_year_dimension_flags(spark):
    rows = {r.year: r for r in year_dimension(spark).collect()}
    assert sorted(rows) == list(range(2018, 2027))
    assert rows[2021].covid_impact and rows[2021].chip_shortage and not rows[2021].chips_act_passed
    assert rows[2023].chips_act_passed and rows[2023].china_export_controls
    assert not any([rows[2018].covid_impact, rows[2018].chip_shortage])
    assert rows[2022].chip_shortage and not rows[2022].china_export_controls
