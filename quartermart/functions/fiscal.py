"""Fiscal calendar arithmetic.

Fiscal years start on 1 May and are named for the calendar year they end in, so
fiscal 2019 Q1 is May to July 2018. Quarters are labelled ``YYYYQn``, months
within a quarter ``QnMm``, and fiscal months are calendar months. The fiscal
week is ``1 + (days since 1 May) div 7``.

Column functions take a date Column; Python helpers work on parameters such as
an as-of date or a quarter label, so that the resulting bounds reach the scan as
literal filters.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_YEAR_START_MONTH = 5
QUARTER_LABEL = re.compile(r"^[0-9]{4}Q[1-4]$")


def _months_into_year(d: Column) -> Column:
    """0 for May, 1 for June ... 11 for April."""
    return (F.month(d) + (12 - FISCAL_YEAR_START_MONTH + 1) - 1) % 12


def fiscal_year(d: Column) -> Column:
    return (F.year(d) + F.when(F.month(d) >= FISCAL_YEAR_START_MONTH, 1).otherwise(0)).cast("int")


def quarter_number(d: Column) -> Column:
    return (F.floor(_months_into_year(d) / 3) + 1).cast("int")


def month_in_quarter(d: Column) -> Column:
    return (_months_into_year(d) % 3 + 1).cast("int")


def fiscal_quarter(d: Column) -> Column:
    """``YYYYQn`` label of the fiscal quarter holding day ``d``."""
    return F.concat(fiscal_year(d).cast("string"), F.lit("Q"), quarter_number(d).cast("string"))


def month_of_quarter(d: Column) -> Column:
    """``QnMm`` label of the month of day ``d`` within its fiscal quarter."""
    return F.concat(F.lit("Q"), quarter_number(d).cast("string"), F.lit("M"),
                    month_in_quarter(d).cast("string"))


def fiscal_year_start(d: Column) -> Column:
    return F.make_date(fiscal_year(d) - 1, F.lit(FISCAL_YEAR_START_MONTH), F.lit(1))


def fiscal_week(d: Column) -> Column:
    return (F.floor(F.datediff(d, fiscal_year_start(d)) / 7) + 1).cast("int")


def quarter_start(d: Column) -> Column:
    return F.add_months(F.trunc(d, "month"), -(_months_into_year(d) % 3))


def quarter_end(d: Column) -> Column:
    return F.date_sub(F.add_months(quarter_start(d), 3), 1)


def next_quarter(d: Column) -> Column:
    """Label of the quarter after the one holding day ``d``."""
    return fiscal_quarter(F.add_months(quarter_start(d), 3))


def previous_quarter(d: Column) -> Column:
    return fiscal_quarter(F.add_months(quarter_start(d), -3))


def short_label_to_quarter(label: Column) -> Column:
    """``FYyy Qn`` (the fund feeds' short form) to ``20yyQn``; other text gives NULL."""
    parts = F.regexp_extract(label, r"^FY([0-9]{2}) Q([1-4])$", 0)
    return F.when(parts != "", F.concat(F.lit("20"), F.regexp_extract(label, r"^FY([0-9]{2}) Q([1-4])$", 1),
                                        F.lit("Q"), F.regexp_extract(label, r"^FY([0-9]{2}) Q([1-4])$", 2)))


def is_quarter_label(label: Column) -> Column:
    return F.coalesce(label.rlike(QUARTER_LABEL.pattern), F.lit(False))


def label_start(label: Column) -> Column:
    """First day of the quarter named by a valid ``YYYYQn`` label."""
    year = F.substring(label, 1, 4).cast("int")
    number = F.substring(label, 6, 1).cast("int")
    return F.add_months(F.make_date(year - 1, F.lit(FISCAL_YEAR_START_MONTH), F.lit(1)), (number - 1) * 3)


def _add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


@dataclass(frozen=True, order=True)
class FiscalQuarter:
    """A fiscal quarter as a parameter value."""

    year: int
    number: int

    @classmethod
    def parse(cls, label: str) -> FiscalQuarter:
        if not isinstance(label, str) or not QUARTER_LABEL.match(label):
            raise ValueError(f"not a fiscal quarter label: {label!r}")
        return cls(int(label[:4]), int(label[5]))

    @classmethod
    def of_day(cls, day: dt.date) -> FiscalQuarter:
        months_in = (day.month - FISCAL_YEAR_START_MONTH) % 12
        year = day.year + (1 if day.month >= FISCAL_YEAR_START_MONTH else 0)
        return cls(year, months_in // 3 + 1)

    @property
    def label(self) -> str:
        return f"{self.year}Q{self.number}"

    @property
    def start(self) -> dt.date:
        return _add_months(dt.date(self.year - 1, FISCAL_YEAR_START_MONTH, 1), (self.number - 1) * 3)

    @property
    def end(self) -> dt.date:
        return _add_months(self.start, 3) - dt.timedelta(days=1)

    def month_start(self, month: int) -> dt.date:
        return _add_months(self.start, month - 1)

    @property
    def next(self) -> FiscalQuarter:
        return FiscalQuarter.of_day(_add_months(self.start, 3))

    @property
    def previous(self) -> FiscalQuarter:
        return FiscalQuarter.of_day(_add_months(self.start, -3))

    def __str__(self) -> str:
        return self.label


@dataclass(frozen=True)
class ClosedWindow:
    """The months to reload for an as-of date, as a half-open day range."""

    as_of: dt.date
    quarter: FiscalQuarter
    months: tuple[int, ...]

    @classmethod
    def for_as_of(cls, as_of: dt.date) -> ClosedWindow:
        """Month 1 of a quarter reloads the whole previous quarter; month 2 reloads
        month 1 of this quarter; month 3 reloads months 1 and 2."""
        current = FiscalQuarter.of_day(as_of)
        month = (as_of.month - FISCAL_YEAR_START_MONTH) % 12 % 3 + 1
        if month == 1:
            return cls(as_of, current.previous, (1, 2, 3))
        return cls(as_of, current, tuple(range(1, month)))

    @property
    def start(self) -> dt.date:
        return self.quarter.month_start(self.months[0])

    @property
    def end_exclusive(self) -> dt.date:
        return _add_months(self.quarter.month_start(self.months[-1]), 1)

    def contains_ts(self, ts: Column) -> Column:
        """Day of timestamp ``ts`` lies in the window; written on the raw column so
        that Parquet row-group statistics can skip data."""
        return day_range(ts, self.start, self.end_exclusive)


@dataclass(frozen=True)
class WholeQuarters:
    """All days of some fiscal quarters."""

    quarters: tuple[FiscalQuarter, ...]

    def contains_ts(self, ts: Column) -> Column:
        inside = F.lit(False)
        for quarter in self.quarters:
            inside = inside | quarter_contains_ts(quarter, ts)
        return inside


@dataclass(frozen=True)
class AllDays:
    """Every day of the history, for jobs that look beyond one closed window."""

    def contains_ts(self, ts: Column) -> Column:
        return ts.isNotNull()


def midnight(day: dt.date) -> Column:
    """Wall-clock midnight of ``day`` as a timestamp without time zone; built from
    text so the session and Python time zones never shift it."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_range(ts: Column, start: dt.date, end_exclusive: dt.date) -> Column:
    """Timestamp ``ts`` falls on a day from ``start`` up to, not including, ``end_exclusive``."""
    return (ts >= midnight(start)) & (ts < midnight(end_exclusive))


def quarter_contains_ts(quarter: FiscalQuarter, ts: Column, months: int = 3) -> Column:
    """Day of ``ts`` lies in the first ``months`` months of ``quarter``."""
    return day_range(ts, quarter.start, _add_months(quarter.start, months))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
