"""Column helpers shared by all operators.

Indicator names may hold spaces, dots or parentheses, so every reference to a
column by name goes through :func:`col`, which quotes it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name for use in Spark column references."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col(quote(name))


def utc_date(time: Column) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def is_set(name: str) -> Column:
    """True where the indicator equals 1; false for 0, other values and null."""
    return F.coalesce(col(name) == 1, F.lit(False))


def is_bad_flag(name: str) -> Column:
    """True where the indicator is null or holds a value other than 0 and 1."""
    c = col(name)
    return c.isNull() | ~c.isin(0, 1)


def count_set(features: Sequence[str]) -> Column:
    """Number of indicators equal to 1 in the row, as int."""
    if not features:
        return F.lit(0)
    terms = [is_set(f).cast("int") for f in features]
    return reduce(lambda a, b: a + b, terms)


def count_bad(features: Sequence[str]) -> Column:
    """Number of indicators that are null or not 0/1 in the row, as int."""
    if not features:
        return F.lit(0)
    terms = [is_bad_flag(f).cast("int") for f in features]
    return reduce(lambda a, b: a + b, terms)


def all_binary(features: Sequence[str]) -> Column:
    """True when every indicator of the row is 0 or 1 (none null)."""
    if not features:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [col(f).isin(0, 1) & col(f).isNotNull() for f in features])


def set_names(features: Sequence[str]) -> Column:
    """Names of the indicators equal to 1, in vocabulary order."""
    if not features:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(is_set(f), F.lit(f)) for f in features]))


def set_positions(features: Sequence[str]) -> Column:
    """0-based vocabulary positions of the indicators equal to 1, ascending."""
    if not features:
        return F.array().cast("array<int>")
    return F.array_compact(
        F.array(*[F.when(is_set(f), F.lit(i)) for i, f in enumerate(features)])
    )


def string_array(values: Iterable[str]) -> Column:
    """A literal array<string> column."""
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])
