"""Business configuration for the jobs: date ranges, price outlier thresholds and sampling."""

from dataclasses import dataclass, replace
from datetime import date, timedelta

ROUNDS_PER_YEAR = 24
SECOND_ROUND_START_DAY = 15
STANDARD_QUANTITIES = (1, 10, 100, 1000, 10000)


@dataclass(frozen=True)
class Period:
    """An inclusive range of quote dates.

    Quotes are compared within half-month intervals called rounds. Round 1 starts on 1 January of
    ``year``. Numbering is continuous across years, so the preceding round is 0.
    """

    year: int
    first_day: date
    last_day: date

    @classmethod
    def of_year(cls, year: int) -> "Period":
        """Create a period covering one calendar year (rounds 1 to 24)."""
        return cls(year, date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def up_to(cls, run_date: date) -> "Period":
        """Create a period covering all dates through ``run_date``, including earlier years."""
        return cls(run_date.year, date.min, run_date)

    def of_rounds(self, first_round: int, last_round: int) -> "Period":
        """Restrict this period to an inclusive range of rounds, preserving their numbering."""
        last_day = self._start_of(last_round + 1) - timedelta(days=1)
        return Period(
            self.year,
            max(self.first_day, self._start_of(first_round)),
            min(self.last_day, last_day),
        )

    def round_of(self, day: date) -> int:
        """Return the number of the round containing ``day``."""
        half = 1 if day.day < SECOND_ROUND_START_DAY else 2
        return (day.year - self.year) * ROUNDS_PER_YEAR + (day.month - 1) * 2 + half

    def _start_of(self, round_no: int) -> date:
        years, rounds = divmod(round_no - 1, ROUNDS_PER_YEAR)
        months, second_half = divmod(rounds, 2)
        if self.year + years < date.min.year:
            return date.min
        return date(
            self.year + years, months + 1, SECOND_ROUND_START_DAY if second_half else 1
        )


@dataclass(frozen=True)
class RatioLimits:
    """Bounds on the ratios of a ladder's median and maximum price to its market's median price.

    The lower bounds default to 0 so that low prices are never rejected as errors.
    """

    median_low: float = 0.0
    median_high: float = 20.0
    peak_low: float = 0.0
    peak_high: float = 50.0

    def two_sided(self) -> "RatioLimits":
        """Return symmetric limits, with each lower bound the reciprocal of its upper bound."""
        return replace(
            self, median_low=1 / self.median_high, peak_low=1 / self.peak_high
        )


@dataclass(frozen=True)
class PricePolicy:
    """Settings that determine which quotes are included in the price tables."""

    period: Period = Period.of_year(2024)
    excluded_regions: tuple[str, ...] = ("Europe", "Asia")
    limits: RatioLimits = RatioLimits()
    history_rounds: int = 7

    def for_year(self, year: int) -> "PricePolicy":
        """Return a copy of this policy for the given calendar year."""
        return replace(self, period=Period.of_year(year))


@dataclass(frozen=True)
class SamplePolicy:
    """Click filters and sample sizes for part sampling.

    Part numbers are used as entered unless ``tidy_part_numbers`` is set, which uppercases and
    trims them so that more sampled parts match the price tables.
    """

    website: str = "site_a"
    month: date = date(2024, 5, 1)
    top_size: int = 1500
    per_category: int = 10
    seed: int = 42
    tidy_part_numbers: bool = False
