"""General-purpose column expressions: finite numbers, safe division, UTC dates and let bindings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places used to compare distances and means, so that floating-point error does not break ties.
COMPARED_DECIMALS = 9

_SECONDS_PER_DAY = 86_400


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` uses it inside array lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def finite(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinity with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def rounded(value: Column | str) -> Column:
    """Round the value to the precision used to compare distances and means."""
    return F.round(value, COMPARED_DECIMALS)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def coalesce_zero(count: Column | str) -> Column:
    """Replace a null count, such as one from an outer join or an empty aggregate, with 0."""
    return F.coalesce(count, F.lit(0))


def coalesce_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def array_sum(counts: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(counts, F.lit(0), lambda acc, x: acc + x)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def hash_partition_value(name: Column | str) -> Column:
    """Hash a name to a fixed-length partition value, prefixed so that its type is never inferred as numeric."""
    return F.concat(F.lit("h"), F.sha2(name, 256))
