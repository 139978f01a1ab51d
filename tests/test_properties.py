"""Properties over generated rows: lookups keep row counts, results ignore partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import rows as R
from tradelens.plans import trade as tradeplans
from tradelens.plans.silver import silver_trade

codes = st.sampled_from([1, 2, 3, 4, 99])
products = st.sampled_from([854110, 854210, 85410, 280410, 854299])
values = st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 5000, allow_nan=False),
                   st.sampled_from([0.0, 0.000004, 0.000005, 1.005]))
raw_rows = st.lists(st.tuples(st.sampled_from([2019, 2020, 2021]), codes, codes, products, values),
                    min_size=0, max_size=40)
# Country lookup with a repeated code (1) and a blank-padded name.
LOOKUP = [(1, "AAA", "Alpha", "North", True), (1, "AAB", " alpha ", "North", True),
          (2, "BBB", "Beta", None, False), (3, "CCC", "Gamma", "South", False)]

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _silver(spark, rows):
    return silver_trade(R.trade(spark, rows), R.countries(spark, LOOKUP))


@SETTINGS
@given(rows=raw_rows)
def test_lookup_never_changes_the_row_count(spark, rows):
    silver = _silver(spark, rows)
    unnamed = silver_trade(R.trade(spark, rows), R.countries(spark, [(50, "Z", "Z", None, False)]))
    assert silver.count() == unnamed.count()


@SETTINGS
@given(rows=raw_rows, parts=st.integers(1, 7))
def test_rankings_and_shares_do_not_depend_on_partitioning(spark, rows, parts):
    base = R.trade(spark, rows)
    shuffled = base.repartition(parts)
    countries = R.countries(spark, LOOKUP)
    for plan in (lambda s: tradeplans.top_exporters(s, k=3),
                 tradeplans.export_concentration, tradeplans.trade_by_category):
        a = sorted(map(repr, plan(silver_trade(base, countries)).collect()))
        b = sorted(map(repr, plan(silver_trade(shuffled, countries)).collect()))
        assert a == b
    shares = tradeplans.export_concentration(silver_trade(base, countries)).collect()
    for year in {r.year for r in shares}:
        last = max((r for r in shares if r.year == year), key=lambda r: r.cumulative_share)
        assert last.cumulative_share == 1.0
