"""Price and volume indexes of small, made-up flows."""

import math

from tests import rows as R
from tradelens.plans.revisions import current_flows, price_volume_split


def test_dearer_and_larger_trade_are_told_apart(spark):
    raw = R.trade(spark, [
        # Twice the price at the same quantity, then the same price at three times the quantity.
        (2020, 1, 2, 854110, 10.0, 5.0), (2021, 1, 2, 854110, 20.0, 5.0), (2022, 1, 2, 854110, 60.0, 15.0),
        # No year before, no quantity, and a product of another kind.
        (2022, 3, 2, 854110, 9.0, 1.0), (2021, 3, 2, 854110, 9.0, None), (2021, 1, 2, 100110, 9.0, 1.0),
        (2020, 1, 2, 854231, 4.0, 2.0), (2022, 1, 2, 854231, 4.0, 2.0),
    ])
    got = {(r.year, r.semiconductor_category[0]): tuple(r)[2:] for r in price_volume_split(current_flows(raw)).collect()}
    assert got[2020, "D"] == (0, None, None, None) and got[2022, "I"] == (0, None, None, None)
    for key, expected in {(2021, "D"): (1, 200, 200, 100), (2022, "D"): (1, 300, 100, 300)}.items():
        assert all(math.isclose(a, b) for a, b in zip(got[key], expected))
    assert len(got) == 5
