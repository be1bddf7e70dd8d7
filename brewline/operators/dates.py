"""Date spines, calendar features and the date dimension."""

from collections.abc import Iterable
from datetime import date

from dateutil.easter import easter
from dateutil.relativedelta import MO, TH, relativedelta
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayname,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    unix_date,
    weekofyear,
    when,
)

from brewline.functions import calendar
from brewline.functions.columns import ColumnOrLiteral, as_column
from brewline.functions.demand import GROWTH_ORIGIN
from brewline.operators.joins import flag_matches
from brewline.operators.sizing import spread
from brewline.sources.schemas import DIM_DATE

# Holidays the chain plans for, each mapped to a function that returns its date for a given year.
HOLIDAYS = {
    "New Year's Day": lambda year: date(year, 1, 1),
    "Easter": easter,
    "Memorial Day": lambda year: date(year, 5, 31) + relativedelta(weekday=MO(-1)),
    "Fourth of July": lambda year: date(year, 7, 4),
    "Labor Day": lambda year: date(year, 9, 1) + relativedelta(weekday=MO),
    "Thanksgiving": lambda year: date(year, 11, 1) + relativedelta(weekday=TH(4)),
    "Christmas": lambda year: date(year, 12, 25),
}


def holiday_dates(
    first_year: int, last_year: int, names: Iterable[str] = HOLIDAYS
) -> list[date]:
    """Return the sorted dates of the named holidays from ``first_year`` to ``last_year``, inclusive."""
    return sorted(
        HOLIDAYS[name](year)
        for name in names
        for year in range(first_year, last_year + 1)
    )


def date_spine(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per ``date`` from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(max((end - start).days + 1, 0))
    day = date_add(lit(start), col("id").cast("int"))
    return offsets.select(
        lit(start).alias("start_date"), lit(end).alias("end_date"), day.alias("date")
    )


def is_active(
    day: ColumnOrLiteral, start: ColumnOrLiteral = None, end: ColumnOrLiteral = None
) -> Column:
    """Return whether ``day`` is between ``start`` and ``end``, inclusive. A null bound is open-ended."""
    day = as_column(day)
    start = as_column(start)
    end = as_column(end)
    return (start.isNull() | (day >= start)) & (end.isNull() | (day <= end))


def filter_active_rows(
    df: DataFrame,
    day: ColumnOrLiteral,
    start: ColumnOrLiteral = None,
    end: ColumnOrLiteral = None,
) -> DataFrame:
    """Keep rows within their entity's active date range. Bounds may be literals or columns."""
    return df.filter(is_active(day, start, end))


def explode_active_days(
    entities: DataFrame,
    open_date: ColumnOrLiteral,
    close_date: ColumnOrLiteral,
    start: ColumnOrLiteral,
    end: ColumnOrLiteral,
) -> DataFrame:
    """Return one row per entity and ``date`` from ``start`` to ``end`` on which the entity is open.

    Each entity's own date range is exploded, which avoids a cross join with all dates followed by a filter.
    """
    bounds = {
        "_first": greatest(as_column(open_date), as_column(start)),
        "_last": least(as_column(close_date), as_column(end)),
    }
    days = when(
        col("_first") <= col("_last"), sequence(unix_date("_first"), unix_date("_last"))
    )
    spine = spread(entities.withColumns(bounds)).select(
        *entities.columns, explode(days).alias("date")
    )
    return spine.withColumn("date", date_from_unix_date("date"))


def add_calendar_features(
    df: DataFrame, date_col: str = "date", origin: ColumnOrLiteral = GROWTH_ORIGIN
) -> DataFrame:
    """Add calendar features derived from ``date_col``. ``months_since_start`` is measured from ``origin``."""
    return df.withColumns(
        {
            "date_key": calendar.date_key(date_col),
            "year": F.year(date_col),
            "month": month(date_col),
            "day": dayofmonth(date_col),
            "calendar_week": weekofyear(date_col),
            "day_of_week": calendar.day_of_week(date_col),
            "day_name": dayname(date_col),
            "is_weekend": calendar.day_of_week(date_col) >= calendar.SATURDAY,
            "season": calendar.season(date_col),
            "fiscal_year": calendar.fiscal_year(date_col),
            "months_since_start": calendar.months_since(date_col, origin),
        }
    )


def flag_holidays(
    df: DataFrame, holidays: DataFrame | Iterable[date], flag_col: str = "is_holiday"
) -> DataFrame:
    """Flag rows whose ``date`` is in a list or DataFrame of holidays. Duplicate holidays have no effect."""
    if isinstance(holidays, DataFrame):
        return flag_matches(df, holidays, "date", flag_col)
    return df.withColumn(flag_col, col("date").isin(list(holidays)).eqNullSafe(True))


def date_dimension(
    spark: SparkSession,
    start: date,
    end: date,
    holidays: DataFrame | Iterable[date] = (),
) -> DataFrame:
    """Build the date dimension from ``start`` to ``end``, inclusive."""
    days = flag_holidays(
        date_spine(spark, start, end), holidays, "is_us_public_holiday"
    )
    return add_calendar_features(days).select(*DIM_DATE.names)
