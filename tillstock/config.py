"""Settings shared by every job.

One frozen object carries the as-of date (which replaces every read of the
clock), the first day of the week, the ageing band bounds and the other
literals the reports depend on, so a run is reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Short company names shown by the company dimension; any other company
# keeps its full name.
DEFAULT_COMPANY_SHORT_NAMES: dict[str, str] = {
    "KESTREL AU": "KAU",
    "KESTREL NZ": "KNZ",
    "BRAMBLE HOME": "BRH",
}

# Upper bounds in days of the ageing bands and the label of each band.
AGE_BAND_BOUNDS: tuple[int, ...] = (30, 90, 180, 270, 364, 544, 728)
AGE_BAND_LABELS: tuple[str, ...] = (
    "(0-30D)", "(1-3M)", "(4-6M)", "(7-9M)", "(10-12M)", "(13-18M)", "(18-24M)", "(24M+)",
)


@dataclass(frozen=True)
class Settings:
    """Run parameters.

    as_of: the business date of the run; "today" everywhere.
    week_start: 'monday' or 'sunday'.
    pricing_from: first day of the weekly pricing grid.
    pricing_weekday: ISO day of week (1 = Monday .. 7 = Sunday) of the
        weekly pricing grid; 6 is Saturday.
    daily_sales_store: the store charted by the daily sales fact.
    excluded_location_keys: location surrogate keys left out of the
        location dimension.
    financial_year_start_month, fiscal_year_start_month: each year is named
        after the calendar year it ends in.
    trading_year_starts: first days of trading years, in order.  Before the
        first one, or without any, a trading year starts on the Monday of the
        week that holds the first day of the financial year.
    trading_week_pattern: weeks in the three months of a trading quarter.
    """

    as_of: dt.date = dt.date(2024, 6, 28)
    week_start: str = "monday"
    pricing_from: dt.date = dt.date(2023, 6, 1)
    pricing_weekday: int = 6
    daily_sales_store: str = "S101"
    dead_stock_days: int = 180
    late_lag_days: int = 2
    company_short_names: dict[str, str] = field(
        default_factory=lambda: dict(DEFAULT_COMPANY_SHORT_NAMES))
    excluded_location_keys: tuple[int, ...] = ()
    financial_year_start_month: int = 7
    fiscal_year_start_month: int = 7
    trading_year_starts: tuple[dt.date, ...] = ()
    trading_week_pattern: tuple[int, int, int] = (4, 4, 5)

    def with_(self, **kw) -> "Settings":
        return replace(self, **kw)


DEFAULT = Settings()
