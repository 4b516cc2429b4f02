"""Calendar expressions. They rely on the session's time zone being UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000
# The least difference between two instants.
ONE_MICROSECOND = timedelta(microseconds=1)


def month_label(moment: Column | str) -> Column:
    """The month of a date or instant, as 'YYYY-MM'."""
    return F.date_format(moment, "yyyy-MM")


def month_number(moment: Column | str) -> Column:
    """Consecutive numbers for consecutive months. Takes a date, an instant or a month's label."""
    day = F.to_date(moment)
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number: Column) -> Column:
    """The first day of the month with that ``month_number``."""
    return F.make_date(
        F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )


def days_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day))


def hour_number(instant: Column | str) -> Column:
    """Consecutive numbers for consecutive hours."""
    return F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR)


def hour_start(number: Column) -> Column:
    """The first instant of the hour with that ``hour_number``."""
    return F.timestamp_seconds(number.cast("bigint") * SECONDS_PER_HOUR)


def day_of_hour(number: Column) -> Column:
    """The day that holds the hour with that ``hour_number``."""
    return F.date_from_unix_date(F.floor(number / HOURS_PER_DAY).cast("int"))


def days_spanned(first_day: Column | str, last_day: Column | str) -> Column:
    """The length of a period that includes both its first and its last day."""
    return F.datediff(last_day, first_day) + 1
