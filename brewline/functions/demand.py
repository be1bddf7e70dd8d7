"""Factors of the multiplicative demand model.

Every setting may be a column, so one query plan covers any number of stores. Null settings fall
back to the defaults below, and a null day produces a null factor.
"""

import math
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    datediff,
    exp,
    greatest,
    lit,
    nullifzero,
    try_element_at,
    when,
)

from brewline.functions.calendar import MONTH_SEASONS, day_of_week, months_since
from brewline.functions.columns import (
    ColumnOrLiteral,
    as_column,
    clamp,
    round_six_decimals,
)

# Default demand planning settings. Weekday weights are ordered Monday to Sunday.
WEEKDAY_WEIGHTS = [0.95, 1.00, 1.05, 1.05, 1.10, 1.20, 1.10]
SEASON_WEIGHTS = {"winter": 0.95, "spring": 1.00, "summer": 1.10, "autumn": 0.98}
GROWTH_ORIGIN = date(2010, 1, 1)
MONTHLY_GROWTH_PCT = 1.0
SHOCK_START = date(2020, 3, 1)
SHOCK_DEPTH = 0.8
SHOCK_SIGMA = 100.0
RECOVERY_START = date(2023, 6, 1)
RECOVERY_RATE = 0.003
SHOCK_LIMITS = (0.1, 1.2)
VOLUME_SCALE = 0.9


def value_or_default(value: ColumnOrLiteral, default: float | date) -> Column:
    """Return ``value``, replacing nulls with ``default``."""
    return coalesce(as_column(value), lit(default))


def holiday_factor(is_holiday: ColumnOrLiteral, holiday_weight: float = 0.0) -> Column:
    return when(as_column(is_holiday), holiday_weight).otherwise(1.0)


def weekday_factor(
    day: ColumnOrLiteral, weights: Column | str | list[float] | None = None
) -> Column:
    """Look up the weekday in ``weights`` (Monday first), falling back to that weekday's default."""
    weekday = day_of_week(day)
    custom_weight = try_element_at(as_column(weights).cast("array<double>"), weekday)
    return coalesce(custom_weight, try_element_at(lit(WEEKDAY_WEIGHTS), weekday))


def season_factor(
    day: ColumnOrLiteral, weights: Mapping[str, ColumnOrLiteral] = SEASON_WEIGHTS
) -> Column:
    """Look up the day's season in ``weights``, falling back to that season's default."""
    resolved_weights = {
        name: value_or_default(weights.get(name), default).cast("double")
        for name, default in SEASON_WEIGHTS.items()
    }
    return try_element_at(
        array(*[resolved_weights[name] for name in MONTH_SEASONS]),
        F.month(as_column(day)),
    )


def growth_factor(
    day: ColumnOrLiteral,
    monthly_pct: ColumnOrLiteral = None,
    origin: ColumnOrLiteral = GROWTH_ORIGIN,
) -> Column:
    """Return growth compounded per calendar month since ``origin``, or 1.0 if ``origin`` is later or null."""
    months = greatest(months_since(day, origin), lit(0))
    return when(
        as_column(day).isNotNull(),
        F.pow(1 + value_or_default(monthly_pct, MONTHLY_GROWTH_PCT) / 100, months),
    )


def launch_ramp(
    day: ColumnOrLiteral, open_date: ColumnOrLiteral, ramp_months: ColumnOrLiteral
) -> Column:
    """Ramp up linearly to 1.0 over the first ``ramp_months`` calendar months. Return 1.0 outside that period."""
    month = months_since(day, open_date) + 1
    ramp_months = as_column(ramp_months)
    return when(month.between(1, ramp_months), month / ramp_months).when(
        as_column(day).isNotNull(), 1.0
    )


def shock_factor(
    day: ColumnOrLiteral,
    start: ColumnOrLiteral = None,
    depth: ColumnOrLiteral = None,
    sigma: ColumnOrLiteral = None,
    recovery_start: ColumnOrLiteral = None,
    recovery_rate: ColumnOrLiteral = None,
) -> Column:
    """Model a sudden demand drop with Gaussian decay, plus a recovery that may overshoot 1.0.

    The drop peaks on ``start``, with a standard deviation of ``sigma`` days. A negative ``depth`` increases demand.
    """
    day = as_column(day)
    elapsed_days = datediff(day, value_or_default(start, SHOCK_START))
    z_score = elapsed_days / value_or_default(
        nullifzero(as_column(sigma).cast("double")), SHOCK_SIGMA
    )
    recovery_days = greatest(
        datediff(day, value_or_default(recovery_start, RECOVERY_START)), lit(0)
    )
    shock = exp(-z_score * z_score / 2)
    recovery = 1 - exp(-value_or_default(recovery_rate, RECOVERY_RATE) * recovery_days)
    factor = 1 + value_or_default(depth, SHOCK_DEPTH) * (recovery - shock)
    low, high = SHOCK_LIMITS
    return when(elapsed_days < 0, 1.0).when(elapsed_days >= 0, clamp(factor, low, high))


def combine_factors(factors: Iterable[ColumnOrLiteral]) -> Column:
    """Multiply the factors from left to right, treating nulls as 1.0."""
    return math.prod(
        (value_or_default(factor, 1.0) for factor in factors), start=lit(1.0)
    )


def planned_volume(
    base: ColumnOrLiteral, factor: ColumnOrLiteral, scale: float = VOLUME_SCALE
) -> Column:
    """Return ``base * factor * scale`` truncated toward zero, or null on int overflow.

    The product is first rounded to six decimals, so float noise such as 8.999999999 still yields 9.
    """
    return round_six_decimals(as_column(base) * as_column(factor) * scale).try_cast(
        "int"
    )
