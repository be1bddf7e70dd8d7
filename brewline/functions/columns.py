"""Helpers shared by the other column functions."""

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    greatest,
    least,
    lit,
    nullif,
    raise_error,
    rint,
    size,
    sort_array,
    struct,
    transform,
    when,
)

ColumnOrLiteral = Column | str | float | date | None
# Eight digits below Spark's maximum precision of 38, so subtracting totals does not reduce the scale.
EXACT_DECIMAL_TYPE = "decimal(30, 9)"


def as_column(value: ColumnOrLiteral) -> Column:
    """Coerce a column, column name or literal to a Column. Naive datetimes are treated as UTC."""
    if isinstance(value, str):
        return col(value)
    if isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return lit(value)


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. The value must not be null."""
    return least(greatest(value, lit(low)), lit(high))


def round_six_decimals(value: Column) -> Column:
    """Round to six decimals to remove float noise. Much cheaper than ``round``, which converts via a string."""
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * 1e6) / 1e6 + 0.0


def to_exact_decimal(value: Column) -> Column:
    """Convert a double to a decimal with scale 9, so that sums are independent of row order.

    Nulls are preserved. NaN, infinity and magnitudes of 1e21 or more raise, as a sum would silently omit them.
    """
    # The direct cast converts via a string, so use it only as a fallback when the scaled value overflows a long.
    scaled_value = rint(value * 1e9).try_cast("bigint")
    range_error = when(
        value.isNotNull(),
        raise_error(format_string("cannot add %s to an exact total", value)),
    )
    return coalesce(
        scaled_value * lit(Decimal("0.000000001")),
        value.try_cast(EXACT_DECIMAL_TYPE),
        range_error,
    )


def exact_sum(name: str) -> Column:
    """Sum a double column deterministically, regardless of partitioning."""
    return F.sum(to_exact_decimal(col(name))).cast("double")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def sorted_comma_list(values: Column) -> Column:
    """Join an array's values with commas in code point order. Return null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), ","))


def stable_argmax(score: Column, name: str) -> Column:
    """Aggregate to the ``name`` value with the highest ``score``. Unlike ``max_by``, break ties by lowest value."""
    return F.min(struct(-score, name))[name].alias(name)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in the given order, or null if none is true."""
    return null_if_empty(
        concat_ws(
            ",", *[when(condition, name) for name, condition in conditions.items()]
        )
    )
