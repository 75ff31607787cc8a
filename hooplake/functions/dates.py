"""Date helpers for run dates, seasons and ages."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hooplake.errors import InvalidRunDateError
from hooplake.functions.casts import as_date

RUN_DATE = "dwh_date"
RUN_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
SEASON_START_MONTH = 8


def parse_run_date(value: date | str) -> date:
    """Parse a date or a valid yyyy-mm-dd string; raise ``InvalidRunDateError`` for anything else."""
    text = str(value)
    if not re.fullmatch(RUN_DATE_PATTERN, text):
        raise InvalidRunDateError(f"run date {value!r} is not written yyyy-mm-dd")
    try:
        return date.fromisoformat(text)
    except ValueError as error:
        raise InvalidRunDateError(f"run date {value!r} is not a real day") from error


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def as_run_date(text: Column) -> Column:
    """Parse a column with the rules of :func:`parse_run_date`, returning null for invalid values."""
    return F.when(text.rlike(rf"\A{RUN_DATE_PATTERN}\z"), as_date(text))


def get_season(day: Column) -> Column:
    """Return the start year of the season containing the date. Seasons start on 1 August."""
    return F.year(day) - (F.month(day) < SEASON_START_MONTH).cast("int")


def week_start(day: Column) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(day, F.weekday(day))


def age_on(day: Column, birth_date: Column) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(date_col: Column) -> Column:
        return F.month(date_col) * 100 + F.dayofmonth(date_col)

    is_before_birthday = to_month_day(day) < to_month_day(birth_date)
    return F.year(day) - F.year(birth_date) - is_before_birthday.cast("int")
