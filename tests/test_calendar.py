"""The calendar against a plain Python computation of the same rules."""

import datetime as dt

from pyspark.sql import functions as F

from tillstock.config import Settings
from tillstock.plans.dimensions import calendar, dim_date, prior_year_month_end


def _monday(d):
    return d - dt.timedelta(days=d.weekday())


def _expected(d, fy_month=7):
    fin_year = d.year + 1 if d.month >= fy_month else d.year
    fin_month = (d.month - fy_month) % 12 + 1
    start = _monday(dt.date(fin_year - 1, fy_month, 1))
    nxt = _monday(dt.date(fin_year, fy_month, 1))
    ty = fin_year + 1 if d >= nxt else (fin_year - 1 if d < start else fin_year)
    ty_start = _monday(dt.date(ty - 1, fy_month, 1))
    week = (d - ty_start).days // 7 + 1
    in_q = (week - 1) % 13
    quarter = min((week - 1) // 13, 3)
    month = 12 if week > 52 else quarter * 3 + (1 if in_q < 4 else 2 if in_q < 8 else 3)
    return dict(financial_year=fin_year, financial_month_of_year=fin_month, trading_year=ty,
                trading_week=week, trading_month=month, week_of_year=d.isocalendar()[1],
                day_of_week_id=d.isoweekday(), is_month_end=(d + dt.timedelta(days=1)).day == 1)


def test_calendar_matches_plain_rules(spark):
    start, end = dt.date(2019, 7, 1), dt.date(2022, 6, 30)
    cal = calendar(spark, F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"), Settings())
    rows = {r["date_day_date"]: r for r in cal.collect()}
    assert len(rows) == (end - start).days + 1
    for d, r in rows.items():
        want = _expected(d)
        assert {k: r[k] for k in want} == want, d


def test_prior_year_month_end_and_date_dimension(spark):
    start, end = dt.date(2019, 7, 1), dt.date(2022, 6, 30)
    cal = calendar(spark, F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"), Settings())
    prior = {r["month_end"]: r["prior_year_month_end"] for r in prior_year_month_end(cal).collect()}
    assert prior[dt.date(2021, 2, 28)] == dt.date(2020, 2, 29)
    assert prior[dt.date(2020, 7, 31)] == dt.date(2019, 7, 31)
    assert dt.date(2019, 7, 31) not in prior
    dims = dim_date(cal, Settings(as_of=dt.date(2021, 3, 3))).collect()
    assert sum(1 for r in dims if r["is_today"]) == 1
    by_month = {}
    for r in dims:
        by_month.setdefault(r["trading_month_id"], []).append(r)
    for rows in by_month.values():
        days = sorted(r["day_of_trading_month"] for r in rows)
        assert days == list(range(1, len(rows) + 1))
        assert all(r["days_in_trading_month"] == len(rows) for r in rows)


def test_trading_years_from_given_starts_and_patterns(spark):
    """A 53-week year between two of 52 weeks, and each week pattern."""
    starts = (dt.date(2019, 6, 30), dt.date(2020, 6, 28), dt.date(2021, 7, 4))  # Sundays
    span = [F.lit(d).cast("date") for d in ("2019-07-01", "2021-07-10")]
    for pattern in ((4, 4, 5), (4, 5, 4), (5, 4, 4)):
        rows = calendar(spark, *span, Settings(trading_year_starts=starts, trading_week_pattern=pattern)).collect()
        for r in rows:
            start = max(s for s in starts if s <= r.date_day_date)
            week = (r.date_day_date - start).days // 7 + 1
            months = [m for m, weeks in enumerate(pattern * 4, 1) for _ in range(weeks)] + [12]
            assert (r.trading_year, r.trading_week, r.trading_month) == (start.year + 1, week, months[week - 1]), r.date_day_date
        assert max(r.trading_week for r in rows if r.trading_year == 2021) == 53


def test_periods_of_every_kind_of_year(spark):
    span = [F.lit(d).cast("date") for d in ("2023-12-30", "2024-07-02")]
    rows = {r.date_day: r for r in calendar(spark, *span, Settings(fiscal_year_start_month=4)).collect()}
    day = rows["2024-02-29"]
    assert (day.week_label, day.month_label, day.quarter_label, day.year_label, day.day_of_quarter) == ("2024-W09", "Feb 2024", "2024-Q1", "2024", 60)
    assert (day.fiscal_year, day.fiscal_month_of_year, day.fiscal_quarter_of_year, day.fiscal_year_label) == (2024, 11, 4, "Fiscal 2024")
    assert (day.financial_year, day.financial_month_id, day.financial_month_of_quarter) == (2024, 202408, 2)
    assert (rows["2023-12-31"].week_id, rows["2024-01-01"].week_id, rows["2024-01-07"].week_of_month) == (202353, 202401, 1)
    assert (rows["2024-06-30"].financial_year, rows["2024-07-01"].financial_year, rows["2024-07-01"].financial_week_id) == (2024, 2025, 202501)
