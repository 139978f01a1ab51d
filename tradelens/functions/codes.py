"""Product codes: six-digit form, prefix tests that push down, hierarchy and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Semiconductor headings and the category each one labels.
SEMICONDUCTOR_HEADINGS = {
    "8541": "Discrete Semiconductors",
    "8542": "Integrated Circuits",
}
OTHER_CATEGORY = "Other"

CODE_WIDTH = 6


def six_digit_code(code: Column | str, width: int = CODE_WIDTH) -> Column:
    """An integer product code written as six digits with its leading zeros restored.

    A code read as a number loses its leading zeros (085410 arrives as 85410).  Values
    outside 0..999999 are not six-digit codes and keep their plain decimal text rather
    than being cut to six characters.
    """
    c = F.col(code) if isinstance(code, str) else code
    limit = 10 ** width
    return (F.when((c >= 0) & (c < limit), F.lpad(c.cast("string"), width, "0"))
             .otherwise(c.cast("string")))


def prefix_range(prefix: str, width: int = CODE_WIDTH) -> tuple[int, int]:
    """The integer codes whose six-digit form starts with ``prefix``."""
    if not prefix.isdigit() or len(prefix) > width:
        raise ValueError(f"not a code prefix: {prefix!r}")
    scale = 10 ** (width - len(prefix))
    low = int(prefix) * scale
    return low, low + scale - 1


def code_has_prefix(code: Column | str, prefixes: Sequence[str], width: int = CODE_WIDTH) -> Column:
    """True when the six-digit form of an integer code starts with any prefix.

    Written as integer ranges, so the predicate reaches the Parquet scan as pushed
    min/max filters instead of a string test on every row.  Null codes give null.
    """
    c = F.col(code) if isinstance(code, str) else code
    test = None
    for prefix in prefixes:
        low, high = prefix_range(prefix, width)
        part = c.between(low, high)
        test = part if test is None else (test | part)
    if test is None:
        raise ValueError("at least one prefix is needed")
    return test


def text_has_prefix(code: Column | str, prefixes: Sequence[str]) -> Column:
    """True when a text code starts with any prefix."""
    c = F.col(code) if isinstance(code, str) else code
    test = None
    for prefix in prefixes:
        part = c.startswith(prefix)
        test = part if test is None else (test | part)
    return test


def classify_by_prefix(code: Column | str, rules: Mapping[str, str] = SEMICONDUCTOR_HEADINGS,
                       default: str | None = OTHER_CATEGORY) -> Column:
    """The label of the first prefix a text code starts with, else ``default``."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for prefix, label in rules.items():
        expr = (F.when(c.startswith(prefix), label) if expr is None
                else expr.when(c.startswith(prefix), label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def code_parent(code: Column | str, digits: int) -> Column:
    """The heading (4 digits) or chapter (2 digits) of a six-character code."""
    c = F.col(code) if isinstance(code, str) else code
    return F.substring(c, 1, digits)
