"""Text clean-up for hand-keyed sheets: trimmed values and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_list(c: Column | str, separators: str = "/") -> Column:
    """Split delimited text into trimmed, non-empty pieces in their original order.

    ``separators`` lists the single characters that separate items.  Null text gives
    null; callers that want an empty list coalesce.
    """
    pattern = "[" + "".join("\\" + ch for ch in separators) + "]"
    pieces = F.transform(F.split(_col(c), pattern), lambda piece: F.trim(piece))
    return F.filter(pieces, lambda piece: piece != "")


def normalise_flag(c: Column | str, allowed: tuple[str, ...] = ("yes", "no")) -> Column:
    """A yes/no flag trimmed and lower-cased; anything else becomes null."""
    x = F.lower(F.trim(_col(c)))
    return F.when(x.isin(*allowed), x)


def clean_lower(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))
