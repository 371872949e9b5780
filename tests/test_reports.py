"""Tests for tie handling, nulls and row order in reports, using hand-computed master data."""

from unittest.mock import Mock

import pytest

from adtally.catalog import QUERIES
from adtally.operators import classification
from adtally.reports import (
    breakdowns,
    charts,
    competition,
    executive,
    performance,
    standings,
)
from adtally.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_column, collect_rows


@pytest.fixture(scope="module")
def odd_master(spark, odd_dir):
    return Warehouse(spark, odd_dir).master()


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (performance.channel_ranking, lambda row: -row.roas),
        (
            performance.underperformer_actions,
            lambda row: (-row.underperforming_flags, row.roas),
        ),
        (performance.type_channel_matrix, lambda row: -row.overall_avg_roas),
        (performance.budget_utilization, lambda row: -row.budget_utilization_pct),
        (performance.monthly_trend, lambda row: (row.month is None, row.month)),
        (performance.top_campaigns, lambda row: (-row.roas, row.campaign_id)),
        (
            performance.region_channel_share,
            lambda row: (row.region is None, row.region, -row.total_spend),
        ),
        (charts.master_preview, lambda row: row.campaign_id),
        (charts.type_efficiency, lambda row: row.avg_roas),
        (charts.flag_distribution, lambda row: row.underperforming_flags),
        (charts.tier_distribution, lambda row: -row.campaigns),
        (charts.worst_underperformers, lambda row: (row.roas, row.campaign_id)),
        (charts.monthly_totals, lambda row: row.month),
    ],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_reports_follow_documented_sort_order(odd_master, report, key):
    keys = [key(row) for row in report(odd_master).collect()]
    assert len(keys) > 1
    assert keys == sorted(keys)


def test_no_underperformers_gives_null_in_summary_and_zero_in_dashboard(make):
    master = make.master(
        {"underperforming_flags": 1, "cpa": 1234.5, "total_revenue": 1234.5}
    )
    assert collect_rows(performance.kpi_summary(master)) == [
        (1, 100, 1235, 12.35, 5, 10, 1235, None)
    ]
    values = collect_column(executive.kpi_dashboard(master), "display_value")
    assert values == [
        "1",
        "$100",
        "$1,234",
        "12.34x",
        "5.00%",
        "10.00%",
        "$1234",
        "0 campaigns",
    ]


def test_channels_are_ranked_before_rounding(make):
    revenues = {"a": 200.4, "b": 200.1, None: 200.1, "d": 100}
    master = make.master(
        *({"channel": name, "total_revenue": r} for name, r in revenues.items())
    )
    ranking = collect_rows(
        performance.channel_ranking(master), "channel", "roas", "roas_rank"
    )
    assert ranking == [("a", 2, 1), ("b", 2, 2), (None, 2, 2), ("d", 1, 4)]
    assert None not in collect_column(charts.channel_comparison(master), "channel")


def test_campaigns_tied_on_roas_share_cumulative_spend(make):
    master = make.master(
        *({"roas": r, "total_spend": s} for r, s in [(2, 20), (2, 10), (1, 5)])
    )
    report = performance.budget_utilization(master)
    assert collect_column(report, "cumulative_spend_by_channel") == [30, 30, 35]


def test_month_over_month_change_skips_missing_months(make):
    revenues = {"2025-01-05": 100, "2025-03-05": 0, "2025-04-05": 50, None: 75}
    master = make.master(
        *({"start_date": day, "total_revenue": r} for day, r in revenues.items())
    )
    changes = collect_rows(
        performance.monthly_trend(master), "mom_revenue_delta", "mom_change_pct"
    )
    assert changes == [(None, None), (-100, -100), (50, None), (25, 50)]


@pytest.mark.parametrize(
    ("campaigns", "quartiles"),
    [
        (3, [1, 2, 3]),
        (11, [1, 1, 1, 2, 2, 2, 3, 3, 3, 4]),
        (36, [1] * 9 + [2]),
        (90, [1] * 10),
    ],
)
def test_top_campaigns_computes_quartiles_over_all_campaigns(
    make, campaigns, quartiles
):
    master = make.master(*({"roas": roas} for roas in range(campaigns)))
    assert (
        collect_column(performance.top_campaigns(master), "roas_quartile") == quartiles
    )


def test_ties_share_a_rank_but_not_a_position(make):
    ranked_df = standings.roas_quartiles(
        make.master(*({"roas": roas} for roas in (1, 3, 3, 2)))
    )
    assert_same_rows(
        collect_rows(
            ranked_df, "campaign_id", "roas_position", "roas_rank", "roas_quartile"
        ),
        [("C001", 1, 1, 1), ("C002", 2, 1, 2), ("C003", 3, 3, 3), ("C000", 4, 4, 4)],
    )


def test_unknown_channel_counts_only_in_matrix_overall_but_gets_heatmap_row(make):
    master = make.master(
        {"roas": 1}, {"channel": "Radio", "roas": 4}, {"campaign_type": "Loyalty"}
    )
    matrix = performance.type_channel_matrix(master)
    assert collect_rows(matrix, "email_roas", "overall_avg_roas") == [(1, 2.5), (2, 2)]
    heatmap = charts.roas_heatmap(master)
    assert heatmap.columns == ["channel", "Loyalty", "Upsell"]
    assert collect_rows(heatmap) == [("Email", 2, 1), ("Radio", None, 4)]


def test_null_roas_defaults_to_break_even_bubble_size(make):
    assert collect_column(
        charts.spend_vs_revenue(make.master({"roas": None})), "bubble_size"
    ) == [40]


def test_wasted_spend_sums_unprofitable_campaigns_regardless_of_flags(make):
    master = make.master(
        {"channel": "b", "roas": 3},
        {"channel": "a", "roas": 3},
        {"channel": "c", "roas": 1, "underperforming_flags": 2},
        {"channel": None, "roas": 0.99, "total_spend": 1234.5},
    )
    assert collect_rows(executive.recommendations(master)) == [
        (1, "Reallocate budget from c to a.", "a delivers highest ROAS consistently."),
        (
            2,
            "Pause 1 flagged campaigns immediately.",
            "Estimated spend recovery: $1,234",
        ),
        (3, "Scale Upsell campaigns.", "Increase budget by 20%."),
    ]


@pytest.mark.parametrize(
    ("flags_of_best", "spends"), [(0, [240, 0, 0]), (2, [0, 100, 0])]
)
def test_spend_is_reallocated_only_if_best_channel_has_unpaused_campaigns(
    make, flags_of_best, spends
):
    low_roas_row = {"channel": "Display", "campaign_type": "Loyalty", "roas": 1}
    master = make.master(
        {"underperforming_flags": flags_of_best},
        low_roas_row,
        low_roas_row | {"underperforming_flags": 3},
    )
    assert (
        collect_column(executive.recommendation_what_if(master), "new_spend") == spends
    )


def test_cube_distinguishes_null_dimension_from_subtotal(make):
    cube = breakdowns.kpi_cube(make.master({}, {"channel": None}))
    by_channel = cube.filter("rolled_up IN (7, 15)")
    assert_same_rows(
        collect_rows(by_channel, "rolled_up", "channel", "campaigns"),
        [(7, "Email", 1), (7, None, 1), (15, None, 2)],
    )


def test_flights_sharing_only_a_boundary_date_do_not_overlap(make):
    flights = [(1, 31), (1, 10), (10, 20), (15, 16)]
    master = make.master(
        *(
            {"start_date": f"2025-01-{a:02d}", "end_date": f"2025-01-{b}"}
            for a, b in flights
        ),
        {"region": "South"},
    )
    overlaps_df = competition.competing_campaigns(master).orderBy("campaign_id")
    assert collect_rows(overlaps_df, "rivals", "rival_budget", "peak_rivals") == [
        (3, 3000, 2),
        (1, 1000, 1),
        (2, 2000, 2),
        (2, 2000, 2),
        (0, 0, 0),
    ]


def test_heatmap_has_a_column_for_every_campaign_type(spark, sample_dir):
    cells = collect_rows(QUERIES["roas_pivot"](spark, sample_dir).drop("campaigns"))
    types = sorted({label for _, label, _ in cells})
    wide_rows = collect_rows(QUERIES["roas_heatmap"](spark, sample_dir))
    assert len(types) > 5
    unpivoted = [
        (row[0], *cell)
        for row in wide_rows
        for cell in zip(types, row[1:], strict=True)
    ]
    assert_same_rows(unpivoted, cells)


def test_heatmap_resolves_case_insensitive_column_name_collisions(make, tmp_path):
    types = ("Upsell", "upsell", "Channel", "v1.5")
    heatmap = charts.roas_heatmap(
        make.master(*({"campaign_type": name} for name in types))
    )
    heatmap.write.parquet(str(tmp_path / "map"))
    assert heatmap.columns == ["channel", "Channel (2)", "Upsell", "upsell (2)", "v1.5"]


@pytest.mark.parametrize("name", ["underperformer_actions", "kpi_thresholds"])
def test_quartile_thresholds_are_computed_once(spark, odd_dir, monkeypatch, name):
    spy = Mock(wraps=classification.rate_thresholds)
    monkeypatch.setattr(classification, "rate_thresholds", spy)
    QUERIES[name](spark, odd_dir)
    spy.assert_called_once()
