"""Tests for calendar logic in the daily time-series analyses, using hand-computed series."""

from datetime import date, timedelta

import pytest

from adtally.operators.cleaning import clean_ads
from adtally.timeline import daily, flights, periods
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def day(number):
    return date(2025, 1, 1) + timedelta(number - 1)


def make_daily_spend(make, cents_by_day):
    return make.daily_totals(
        *({"date": day(n), "spend_cents": c} for n, c in cents_by_day.items())
    )


def test_rolling_windows_span_days_not_rows(make):
    rolling_df = daily.rolling_campaign_kpis(
        make_daily_spend(make, {1: 100, 7: 200, 8: 400, 29: 800})
    )
    window_sums = collect_rows(rolling_df.orderBy("date"), "spend_7d", "spend_28d")
    assert window_sums == [(1, 1), (3, 3), (6, 7), (8, 14)]


@pytest.mark.parametrize(
    ("cents", "directions"), [(900, []), (901, ["spike"]), (100, []), (99, ["drop"])]
)
def test_anomaly_requires_more_than_threefold_deviation_from_median(
    make, cents, directions
):
    spend_df = make_daily_spend(
        make, {1: 5000, **dict.fromkeys(range(2, 8), 300), 15: cents}
    )
    assert collect_column(daily.spend_anomalies(spend_df), "direction") == directions


@pytest.mark.parametrize("retention", [0.5, 0.01, 0.95])
def test_carryover_uses_full_history_without_overflow(make, retention):
    cents = {n: 10**12 // (1 + n % 5) for n in [*range(1, 3000, 7), 3900, 4800]}
    carryover_df = daily.spend_carryover(
        make_daily_spend(make, cents), retention
    ).orderBy("date")
    expected = [
        sum(
            c / 100 * (1 - retention) * retention ** (t - n)
            for n, c in cents.items()
            if n <= t
        )
        for t in cents
    ]
    assert collect_column(carryover_df, "effective_spend") == pytest.approx(
        expected, rel=1e-9
    )


def test_carryover_decays_by_calendar_day_within_each_campaign(make):
    spends = [
        ("A", 4, 0),
        ("B", 2, 400),
        ("C", 3, 0),
        ("A", 1, 1600),
        ("C", 2, 800),
        ("A", 2, 800),
    ]
    rows = [
        {"campaign_id": name, "date": day(n), "spend_cents": c} for name, n, c in spends
    ]
    carryover_df = daily.spend_carryover(make.daily_totals(*rows)).orderBy(
        "campaign_id", "date"
    )
    assert collect_column(carryover_df, "effective_spend") == [8, 8, 2, 2, 4, 2]


def test_carryover_roas_is_null_for_negligible_effective_spend(make):
    carryover_df = daily.spend_carryover(
        make_daily_spend(make, {1: 100, 900: 0})
    ).orderBy("date")
    assert collect_rows(carryover_df, "effective_spend", "carryover_roas") == [
        (0.5, 0),
        (0.5**900, None),
    ]


def test_includes_leading_and_trailing_gaps_up_to_last_reported_date(make):
    ads = make.ads(
        *({"date": day(n)} for n in (3, 4, 7)), {"campaign_id": None, "date": day(9)}
    )
    master = make.master(
        {"campaign_id": "A"}, {"campaign_id": "dark"}, {"start_date": day(10)}
    )
    gaps = flights.delivery_gaps(master, clean_ads(ads))
    expected = [("A", 1, 2), ("A", 5, 6), ("A", 8, 9), ("dark", 1, 9)]
    assert_same_rows(
        collect_rows(gaps, "campaign_id", "gap_start", "gap_end"),
        [(name, day(start), day(end)) for name, start, end in expected],
    )


def test_planned_spend_is_clamped_to_flight_dates(make):
    master = make.master({"campaign_id": "A", "budget_usd": 30})
    pacing = flights.budget_pacing(
        master, make_daily_spend(make, {0: 100, 2: 300, 40: 5600})
    )
    assert collect_rows(
        pacing.orderBy("date"), "planned_to_date", "pace", "budget_left"
    ) == [
        (0, None, 29),
        (2, 2, 26),
        (30, 2, -30),
    ]


def test_payback_requires_spend_and_can_be_reversed(make):
    spend_and_revenue = [(0, 100), (300, 0), (0, 200), (500, 0), (0, 600), (100, 0)]
    rows = (
        {"date": day(n), "spend_cents": spend, "revenue_cents": revenue}
        for n, (spend, revenue) in enumerate(spend_and_revenue, start=1)
    )
    payback = flights.payback_dates(
        make.master({"campaign_id": "A"}, {}), make.daily_totals(*rows)
    )
    assert collect_rows(payback.orderBy("campaign_id")) == [
        ("A", day(3), day(5), 5, 0),
        ("C001", None, None, 0, 0),
    ]


def test_week_without_spend_resets_flag_streak(make):
    profitable_row = {"campaign_id": "B", "revenue_cents": 900}
    weeks = [(0, {}), (1, {}), (3, {}), (4, {}), (5, {"revenue_cents": 900})]
    daily_totals_df = make.daily_totals(
        *(
            {"date": day(7 * n + 8), "spend_cents": 100, "clicks": 10} | row
            for n, row in weeks
        ),
        *(
            {"date": day(7 * n + 8), "spend_cents": 100} | profitable_row
            for n in range(6)
        ),
    )
    master = make.master({"campaign_id": "A"}, {"campaign_id": "B"})
    assert_same_rows(
        collect_rows(periods.weekly_flag_streaks(master, daily_totals_df)),
        [("A", 5, 4, 2, day(6)), ("B", 6, 0, 0, None)],
    )
