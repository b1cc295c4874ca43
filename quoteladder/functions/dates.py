"""Column expressions for scrape dates and half-month rounds."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteladder.policy import ROUNDS_PER_YEAR, SECOND_ROUND_START_DAY, Period

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MAX_IN_LIST_DAYS = 184


def parse_strict_date(column: str) -> Column:
    """Parse a string column strictly as yyyy-MM-dd; return null for malformed or invalid dates."""
    return F.expr(
        f"if(`{column}` RLIKE r'{_ISO_DATE_PATTERN}', try_cast(`{column}` AS date), NULL)"
    )


def is_date_in_period(column: str, period: Period) -> Column:
    """Check whether a string column passes ``parse_strict_date`` and falls within the period.

    Comparing raw strings allows predicate pushdown to skip Parquet row groups. A few malformed
    dates defeat min/max pruning but not dictionary filtering, which needs an explicit list of
    dates, so short periods use an IN list.
    """
    n_days = (period.last_day - period.first_day).days + 1
    if 0 < n_days <= _MAX_IN_LIST_DAYS:
        days = ", ".join(
            f"'{period.first_day + timedelta(days=n)}'" for n in range(n_days)
        )
        return F.expr(f"`{column}` IN ({days})")
    in_range = F.expr(
        f"`{column}` >= '{period.first_day}' AND `{column}` <= '{period.last_day}'"
    )
    return in_range & parse_strict_date(column).isNotNull()


def half_month_round(column: str, year: int) -> Column:
    """Return a date column's half-month index, where 1 is the first half of January in ``year``."""
    return F.expr(
        f"""(year(`{column}`) - {year:d}) * {ROUNDS_PER_YEAR} + (month(`{column}`) - 1) * 2
            + if(day(`{column}`) < {SECOND_ROUND_START_DAY}, 1, 2)"""
    )


def month_start(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")
