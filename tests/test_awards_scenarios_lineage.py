import datetime as dt

from tests import rows as R
from tradelens.plans import awards as aw
from tradelens.plans import lineage as ln
from tradelens.plans import scenarios as sc
from tradelens.schemas import DATA_DICTIONARY, SOURCE_REGISTRY

D = dt.date


def _awards(spark):
    return R.awards(spark, [
        (1, "A Co", "AA/BB", None, "memory", 2.0, 1.5, "finalized", D(2023, 1, 1), D(2023, 3, 2), 2026, None),
        (1, "A Co", "AA/BB", None, "memory", 2.0, 1.5, "finalized", D(2023, 1, 1), D(2023, 3, 2), 2026, None),
        (2, "B Co", "AA / AA", None, "logic", 0.5, 0.0, "proposed", D(2024, 1, 1), None, 2026, None),
        (3, "C Co", None, None, "logic", 1.0, None, "withdrawn", None, None, None, None),
        (4, "D Co", "TBD", None, "memory", 1.0, 2.0, "finalized", D(2024, 5, 1), D(2024, 4, 1), 2027, None),
        (5, "E Co", " / ", None, "memory", 1.0, 0.0, "renegotiating", D(2024, 5, 1), None, 2027, None),
    ])


def test_scorecard_details_add_up_to_subtotals(spark):
    rows = aw.award_scorecard(_awards(spark)).collect()
    total = [r for r in rows if r.level == 2][0]
    assert total.awards == 5 and total.announced_b == 5.5
    for status in {r.status for r in rows if r.level == 1}:
        sub = [r for r in rows if r.level == 1 and r.status == status][0]
        details = [r for r in rows if r.level == 0 and r.status == status]
        assert sum(r.awards for r in details) == sub.awards
        assert abs(sum(r.gap_b for r in details) - sub.gap_b) < 1e-12
    proposed = [r for r in rows if r.level == 1 and r.status == "proposed"][0]
    assert proposed.gap_b == 0.5


def test_timeline_skips_awards_without_both_dates(spark):
    got = {r.expected_completion: r for r in aw.award_timeline(_awards(spark)).collect()}
    assert got[2026].awards == 2 and got[2026].open_awards == 1
    assert got[2026].mean_days_to_sign == 60.0
    assert got[None].mean_days_to_sign is None


def test_states_split_count_each_award_once_per_state(spark):
    got = {r.state: (r.awards, r.announced_b) for r in aw.award_states(_awards(spark)).collect()}
    assert got == {"AA": (2, 2.5), "BB": (1, 2.0), "TBD": (1, 1.0), None: (1, 1.0)}


def test_listing_numbers_by_amount_then_id(spark):
    rows = aw.award_listing(_awards(spark)).orderBy("position").collect()
    assert [r.award_id for r in rows] == [1, 3, 4, 5, 2]
    assert [r.position for r in rows] == [1, 2, 3, 4, 5]


def test_listing_numbering_spans_many_partitions(spark):
    from pyspark.sql import functions as F
    from tradelens.operators.ranking import number_in_order
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("v"))
    rows = number_in_order(df, [F.col("v").desc()], partitions=13).collect()
    assert sorted((r.position, r.v) for r in rows) == [(p, 5000 - p) for p in range(1, 5001)]


def test_curated_awards_name_the_first_broken_rule(spark):
    got = {r.award_id: r.reason for r in aw.curate_awards(_awards(spark)).collect()}
    assert got == {1: None, 2: None, 3: None, 4: "finalized_above_announced",
                   5: "signed_without_date"}


def _scenarios(spark):
    base = ("S", "A", "ind", 50, 10, 29, "yes", "YES ", "yes", "yes", 10.0, 5.0, 20, "s", "Yes",
            "chips", "p")
    rows = [base,
            ("S", "A", "ind2", 150, 10, 30, "no", "no", "yes", "maybe", 30.0, None, 40, "s", "yes", "c", "p"),
            ("S", "B", "ind", 50, 10, None, None, "no", "no", "no", 10.0, 1.0, 20, "s", "sort of", "c", "p")]
    return R.scenarios(spark, rows)


def test_wall_flags_use_strict_below(spark):
    got = {(r.scenario_code, r.industry): (r.wall_30, r.wall_60)
           for r in sc.inventory_wall_flags(_scenarios(spark)).collect()}
    assert got == {("A", "ind"): ("yes", "yes"), ("A", "ind2"): ("no", "yes"), ("B", "ind"): (None, None)}


def test_matrix_keeps_stored_flags_and_compares(spark):
    got = {(r.scenario_code, r.industry, r.horizon_days): (r.stored_flag, r.derived_flag, r.agrees)
           for r in sc.scenario_matrix(_scenarios(spark)).collect()}
    assert got[("A", "ind", 60)] == ("yes", "yes", True)
    assert got[("A", "ind2", 180)] == ("maybe", "yes", False)
    assert got[("B", "ind", 30)] == (None, None, None)


def test_impact_weights_within_a_scenario(spark):
    got = {r.scenario_code: r for r in sc.scenario_impact(_scenarios(spark)).collect()}
    assert got["A"].weighted_dependency_pct == (10 * 50 + 30 * 150) / 40
    assert got["A"].gdp_impact_b == 5.0 and got["A"].out_30 == 1


def test_curated_scenarios_flag_out_of_range_and_unknown_state(spark):
    got = {(r.scenario_code, r.industry): (r.reason, r.hits_wall_180day, r.scenario_already_active)
           for r in sc.curate_scenarios(_scenarios(spark)).collect()}
    assert got[("A", "ind")] == (None, "yes", "yes")
    assert got[("A", "ind2")] == ("pct_out_of_range", None, "yes")
    assert got[("B", "ind")] == ("unknown_active_state", "no", "sort of")


def test_dictionary_parsing(spark):
    sheet = spark.createDataFrame([
        ("ds", " col ", "int", "d", "SRC1 / SRC2, SRC1", " 2 ", "e", "n", "verified"),
        ("ds", " col ", "int", "d", "SRC1 / SRC2, SRC1", " 2 ", "e", "n", "verified"),
        ("ds", "c2", "int", "d", None, "Varies", "e", "n", "VERIFIED"),
        ("ds", "c3", "int", "d", "DERIVED", "high", "e", "n", None),
        (None,) * 9,
    ], DATA_DICTIONARY)
    rows = {r.column_name: r for r in ln.load_data_dictionary(sheet).collect()}
    assert len(rows) == 3
    assert rows["col"].source_ids == ["SRC1", "SRC2", "SRC1"] and rows["col"].reliability_tier == 2
    assert rows["col"].verification_status == "VERIFIED"
    assert rows["c2"].source_ids == [] and rows["c2"].tier_varies and rows["c2"].reliability_tier is None
    assert rows["c3"].reliability_tier is None and not rows["c3"].tier_varies
    registry = spark.createDataFrame([("SRC1", "Pub", "t", None, None, D(2024, 1, 1), 1, "x", "u", "f", "n")],
                                     SOURCE_REGISTRY)
    lineage = ln.column_lineage(ln.load_data_dictionary(sheet), registry)
    tokens = sorted((r.column_name, r.source_token or "", r.registered) for r in lineage.collect())
    assert tokens == [("c2", "", False), ("c3", "DERIVED", False), ("col", "SRC1", True),
                      ("col", "SRC1", True), ("col", "SRC2", False)]
    unsourced = [(r.column_name, r.source_token) for r in ln.unsourced_columns(lineage).collect()]
    assert unsourced == [("col", "SRC2")]
