"""Money arithmetic: amounts are doubles in the source and exact decimals when summed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def to_money(value: Column | str) -> Column:
    """An amount taken to 2 decimals as an exact decimal; null counts as 0."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v.cast(MONEY), F.lit(0).cast(MONEY))


def money_sum(value: Column | str) -> Column:
    """Exact sum of 2-decimal amounts, 0 when there is nothing to add."""
    return F.coalesce(F.sum(to_money(value)), F.lit(0)).cast(MONEY)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double, 0 when ``whole`` is 0 (never raises)."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def round_half_even_exact(x: Column, places: int = 1) -> Column:
    """Round a double by its exact binary value, ties to even (as Python's ``round``).

    ``format_number`` formats the exact binary value with HALF_EVEN, so 0.35
    (stored as 0.34999...) gives 0.3 and 2.25 gives 2.2. Spark's ``round`` and
    ``bround`` go through the shortest decimal text and would give 0.4.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")
