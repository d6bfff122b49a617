"""Date arithmetic for load windows and reporting period labels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

MONTHLY = "Monthly"
QUARTERLY = "Quarterly"
YTD = "YTD"


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return month_start(day, 1) - timedelta(days=1)


def quarter_start(day: date, quarter_offset: int = 0) -> date:
    """Return the first day of the quarter containing `day`, shifted by `quarter_offset` quarters."""
    return month_start(day, 3 * quarter_offset - (day.month - 1) % 3)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`, with no lower bound if `start` is None."""

    start: date | None
    end: date

    def __post_init__(self) -> None:
        if self.start is not None and self.start > self.end:
            raise ValueError(
                f"the range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def look_back(cls, run_date: date, days: int | None) -> DateRange:
        """Return the full months spanning a lookback of `days` from `run_date`; all history if None."""
        if days is None:
            return cls(None, month_end(run_date))
        if days < 0:
            raise ValueError("the look-back cannot be negative")
        return cls(month_start(run_date - timedelta(days=days)), month_end(run_date))

    @classmethod
    def closed_months(cls, run_date: date, num_months: int) -> DateRange:
        """Return the `num_months` full months before the month of `run_date`."""
        return cls(
            month_start(run_date, -num_months),
            month_start(run_date) - timedelta(days=1),
        )

    def through(self, day: date) -> DateRange:
        """Return this range with its end capped at `day`."""
        return DateRange(self.start, min(self.end, day))

    def whole_months(self) -> DateRange:
        """Return this range expanded to month boundaries."""
        return DateRange(self.start and month_start(self.start), month_end(self.end))

    def covers(self, other: DateRange) -> bool:
        """Return whether this range fully contains `other`."""
        return (self.start or date.min) <= (
            other.start or date.min
        ) and other.end <= self.end

    def overlaps(self, other: DateRange) -> bool:
        """Return whether the two ranges share at least one day."""
        return (self.start or date.min) <= other.end and (
            other.start or date.min
        ) <= self.end

    def touches_month_of(self, day: date) -> bool:
        """Return whether this range overlaps the month containing `day`."""
        return (self.start or date.min) <= month_end(day) and month_start(
            day
        ) <= self.end

    def chunks(self, chunk_months: int) -> list[DateRange]:
        """Split the range into chunks of `chunk_months` months, from the start of its first month."""
        if self.start is None or chunk_months < 1:
            raise ValueError("chunks need a start and a length of at least one month")
        ranges, chunk_start = [], month_start(self.start)
        while chunk_start <= self.end:
            next_start = month_start(chunk_start, chunk_months)
            ranges.append(
                DateRange(chunk_start, min(next_start - timedelta(days=1), self.end))
            )
            chunk_start = next_start
        return ranges

    def holds(self, column: str) -> str:
        """Return a SQL range predicate on a date or TIMESTAMP_NTZ; only dates allow scan pruning."""
        upper_bound = f"{column} < DATE'{self.end + timedelta(days=1)}'"
        return (
            upper_bound
            if self.start is None
            else f"({column} >= DATE'{self.start}' AND {upper_bound})"
        )


@dataclass(frozen=True)
class Calendar:
    """The reporting periods covering `first_month` through `last_month`."""

    first_month: date
    last_month: date
    granularities: tuple[str, ...] = (MONTHLY, QUARTERLY, YTD)

    @classmethod
    def two_years(cls, run_date: date) -> Calendar:
        """Build a monthly, quarterly and YTD calendar for last year and this year to date."""
        return cls(date(run_date.year - 1, 1, 1), month_start(run_date))

    @classmethod
    def since(cls, start: date, run_date: date) -> Calendar:
        """Build a monthly and quarterly calendar from `start` to the run date."""
        return cls(month_start(start), month_start(run_date), (MONTHLY, QUARTERLY))

    @classmethod
    def rolling_quarters(cls, run_date: date, num_quarters: int = 4) -> Calendar:
        """Build a monthly and quarterly calendar for this quarter and the previous `num_quarters`."""
        return cls.since(quarter_start(run_date, -num_quarters), run_date)

    @property
    def days(self) -> DateRange:
        """The date range spanning all months in the calendar."""
        return DateRange(self.first_month, month_end(self.last_month))

    @property
    def months(self) -> list[date]:
        """The first day of each month."""
        return [month.start for month in self.days.chunks(1)]

    def periods_of(
        self, month: date, whole_years: bool = False
    ) -> list[tuple[str, str]]:
        """Return the (granularity, label) of each period that includes `month`.

        For like-for-like comparison, every YTD period ends at the same month of the year as
        `last_month`, unless `whole_years` is set.
        """
        labels = {
            MONTHLY: month.isoformat(),
            QUARTERLY: f"Q{(month.month + 2) // 3}-{month.year}",
        }
        if whole_years or month.month <= self.last_month.month:
            labels[YTD] = f"YTD-{month.year}"
        return [
            (grain, label)
            for grain, label in labels.items()
            if grain in self.granularities
        ]

    @property
    def periods(self) -> list[tuple[str, str]]:
        """The (granularity, label) of every distinct period, ordered by first month."""
        all_periods = (
            period for month in self.months for period in self.periods_of(month, True)
        )
        return list(dict.fromkeys(all_periods))


def month_start_expr(date_col: str) -> str:
    """Return an expression that truncates a date or TIMESTAMP_NTZ to the first of its month."""
    return f"trunc(cast({date_col} AS date), 'month')"


def quarter_label_expr(date_col: str) -> str:
    """Return an expression for a quarter label such as 'Q1-2026'."""
    return f"concat('Q', quarter({date_col}), '-', year({date_col}))"


def explode_periods(date_col: str) -> str:
    """Return a select expression emitting a row each for the month, quarter and year of `date_col`."""
    return f"""stack(3,
        '{MONTHLY}', cast({month_start_expr(date_col)} AS string),
        '{QUARTERLY}', {quarter_label_expr(date_col)},
        '{YTD}', concat('YTD-', year({date_col}))) AS (time_granularity, time_period)"""


def partition_month(date_col: str, run_date: date) -> str:
    """Return the partition column expression: month end, or the run date for the current month."""
    last_day = f"last_day({date_col})"
    return f"if({last_day} = DATE'{month_end(run_date)}', DATE'{run_date}', {last_day}) AS partition_month"


def period_columns(date_col: str, run_date: date) -> list[str]:
    """Return select expressions for a fact row's month, quarter, year and partition columns."""
    return [
        f"{month_start_expr(date_col)} AS month_start",
        f"{quarter_label_expr(date_col)} AS quarter_year",
        f"year({date_col}) AS ytd_year",
        partition_month(date_col, run_date),
    ]
