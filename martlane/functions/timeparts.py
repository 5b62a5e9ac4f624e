"""Date and time-of-day expressions used to build the sales marts.

The feeds carry a calendar date and a separate time-of-day text. A time is
parsed once into microseconds since midnight (:func:`time_micros`); the
stamp and the lead time are then plain arithmetic on that number and the
date, without ever consulting the session time zone. Everything is a
built-in Spark expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:mm:ss or HH:mm:ss, optionally followed by a dot and 1-7 fraction digits.
TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?$"

MICROS_PER_SECOND = 1_000_000


def time_micros(time: Column) -> Column:
    """Microseconds since midnight of a valid time of day; null otherwise.

    Valid means, after trimming surrounding spaces, H:mm:ss or HH:mm:ss with
    hours 0-23 and minutes and seconds 0-59, optionally followed by a dot and
    1-7 fraction digits; the fraction is cut to microseconds. Null, empty and
    junk texts give null, never midnight.

    One regular-expression test checks the shape. Spark's own cast then reads the
    time on the first day of 1970 and rejects hours, minutes and seconds that do
    not exist.
    """
    t = F.trim(time)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    read = F.concat(F.lit("1970-01-01 "), t).try_cast("timestamp_ntz")
    return F.when(t.rlike(TIME_PATTERN), F.timestamp_diff("MICROSECOND", epoch, read))


def time_is_valid(time: Column) -> Column:
    """True when ``time`` reads as a valid time of day; false for null or junk."""
    return time_micros(time).isNotNull()


def stamp_from_micros(date: Column, micros: Column) -> Column:
    """``timestamp_ntz`` of a date plus microseconds of the day; null if either is."""
    return F.when(date.isNotNull() & micros.isNotNull(),
                  F.timestamp_add("MICROSECOND", micros, date.cast("timestamp_ntz")))


def combine_date_time(date: Column, time: Column) -> Column:
    """The ``timestamp_ntz`` of a date plus a time-of-day text.

    Null when the date is null or the time is null or invalid; an invalid time
    never turns into midnight. The result does not depend on the session zone.
    """
    return stamp_from_micros(date, time_micros(time))


def whole_seconds(micros: Column) -> Column:
    return F.floor(micros / MICROS_PER_SECOND).cast("long")


def seconds_between_micros(start_date: Column, start_micros: Column,
                           end_date: Column, end_micros: Column) -> Column:
    """Signed count of whole-second boundaries from start to end: the
    difference of the two stamps after dropping both fractions."""
    days = F.datediff(end_date, start_date).cast("long")
    return days * 86400 + (whole_seconds(end_micros) - whole_seconds(start_micros))


def seconds_between(start_date: Column, start_time: Column,
                    end_date: Column, end_time: Column) -> Column:
    """Whole-second boundaries between two date and time-text pairs."""
    return seconds_between_micros(start_date, time_micros(start_time),
                                  end_date, time_micros(end_time))


def hours_rounded(seconds: Column) -> Column:
    """Seconds as hours rounded to 2 decimals, halves away from zero.

    Exact decimal arithmetic: 18 s is 0.01 h, -18 s is -0.01 h, 17 s is 0.0 h.
    The quotient keeps 6 decimals, enough to tell every multiple of 1/3600
    from the rounding midpoint, and ``seconds`` is referenced only once.
    """
    hours = seconds.cast("decimal(20,0)") / F.lit(3600).cast("decimal(4,0)")
    return F.round(hours, 2).cast("double")


def lead_time_from_micros(start_date: Column, start_micros: Column,
                          end_date: Column, end_micros: Column) -> Column:
    """Signed lead time in hours between two parsed stamps; null if any part is."""
    return hours_rounded(seconds_between_micros(start_date, start_micros, end_date, end_micros))


def lead_time_between(start: Column, end: Column) -> Column:
    """Signed lead time in hours between two ``timestamp_ntz`` stamps, as
    :func:`lead_time_from_micros` has it; null if either is."""
    def second_of_day(stamp):
        return (F.hour(stamp) * 60 + F.minute(stamp)) * 60 + F.second(stamp)
    days = F.datediff(end, start).cast("long")
    return hours_rounded(days * 86400 + (second_of_day(end) - second_of_day(start)))


def lead_time_hours(start_date: Column, start_time: Column,
                    end_date: Column, end_time: Column) -> Column:
    """Signed lead time in hours from the first stamp to the second, 2 decimals."""
    return lead_time_from_micros(start_date, time_micros(start_time),
                                 end_date, time_micros(end_time))


def month_start(date: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", date.cast("timestamp_ntz")).cast("date")
