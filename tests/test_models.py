"""Test the models against brute-force references, synthetic effects and holdout data."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.changes.history import build_campaign_states
from adtally.models import (
    allocation,
    attribution,
    bootstrap,
    clusters,
    early_warning,
    elasticity,
    factors,
    forecast,
    media_mix,
    queries,
    uplift,
)
from adtally.reports.breakdowns import segment_shares
from adtally.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def day(day_number):
    return date(2025, 1, 1) + timedelta(day_number - 1)


@pytest.fixture(scope="module")
def odd_master(spark, odd_dir):
    return Warehouse(spark, odd_dir).master()


@pytest.fixture(scope="module")
def sample_master(spark, sample_dir):
    return Warehouse(spark, sample_dir).master()


@pytest.fixture(params=["odd_master", "sample_master"])
def master(request):
    return request.getfixturevalue(request.param)


def test_roas_interval_matches_reference_bootstrap(make):
    rng = np.random.default_rng(5)
    roas_values = np.concatenate([np.zeros(20), rng.lognormal(0, 1.2, 40).round(2)])
    other_rows = [{"channel": "Rare"}] * 29 + [{"channel": None}]
    campaigns = make.master(*({"roas": roas} for roas in roas_values), *other_rows)
    actual = collect_rows(bootstrap.channel_roas_interval(campaigns).orderBy("channel"))
    (_, size, mean, low, high), rare_row = actual
    bootstrap_means = rng.choice(roas_values, (100_000, len(roas_values))).mean(axis=1)
    assert (size, mean) == (60, pytest.approx(roas_values.mean()))
    assert 0.01 < (bootstrap_means < low).mean() < 0.04
    assert 0.96 < (bootstrap_means < high).mean() < 0.99
    assert rare_row == ("Rare", 29, 2, None, None)
    reshuffled = campaigns.orderBy(F.desc("campaign_id")).repartition(3)
    assert (
        collect_rows(bootstrap.channel_roas_interval(reshuffled).orderBy("channel"))
        == actual
    )


def best_spends_by_bisection(spend, revenue):
    low, high = 1e-30, 1e30
    for _ in range(200):
        mid = np.sqrt(low * high)
        candidate_spend = spend * np.clip(mid * (revenue / spend) ** 2, 0.8, 1.2)
        low, high = (mid, high) if candidate_spend.sum() < spend.sum() else (low, mid)
    return candidate_spend


def check_optimizer(campaigns):
    rows_by_region = defaultdict(list)
    for row in campaigns.where("total_revenue > 0").collect():
        rows_by_region[row.region].append(row)
    expected = []
    for rows in rows_by_region.values():
        spend, revenue = np.array(
            [(row.total_spend, row.total_revenue) for row in rows], float
        ).T
        optimal_spend = best_spends_by_bisection(spend, revenue)
        projected_revenue = revenue * np.sqrt(optimal_spend / spend)
        ids = [row.campaign_id for row in rows]
        expected += zip(
            ids, optimal_spend.tolist(), projected_revenue.tolist(), strict=True
        )
    result = allocation.budget_optimizer(campaigns)
    assert_same_rows(
        collect_rows(result, "campaign_id", "new_spend", "projected_revenue"), expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_optimizer_matches_bisection(master):
    check_optimizer(master)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_optimizer_handles_edge_cases(make):
    campaigns_by_region = {
        "lone": [(100, 7)],
        "equal": [(100, 200), (50, 100), (10, 20)],
        "all at their bounds": [(100, 900), (100, 10)],
        None: [(0.01, 9e9), (500, 1000), (400, 900), (9e3, 0.01), (2e4, 3e4)],
    }
    rows = (
        {"region": region, "total_spend": spend, "total_revenue": revenue}
        for region, campaigns in campaigns_by_region.items()
        for spend, revenue in campaigns
    )
    check_optimizer(make.master(*rows))


def check_margins(fit):
    cells = fit.toArrow().to_pandas().astype({"spend": float, "revenue": float})
    cells["fitted"] = cells["spend"] * cells["expected_roas"]
    for dimension in factors.DIMENSIONS:
        margins = cells.groupby(dimension)[["fitted", "revenue"]].sum()
        np.testing.assert_allclose(margins["fitted"], margins["revenue"], rtol=1e-9)
    np.testing.assert_allclose(cells["lift"], cells["revenue"] / cells["fitted"])
    indicators = [
        cells[name] == label
        for name in factors.DIMENSIONS
        for label in set(cells[name])
    ]
    design = np.array(indicators, float).T
    log_roas = np.log(cells["expected_roas"])
    np.testing.assert_allclose(
        design @ np.linalg.lstsq(design, log_roas)[0], log_roas, atol=1e-9
    )


def test_factor_fit_is_multiplicative_and_matches_marginal_totals(master):
    check_margins(factors.roas_factor_fit(master))


def test_factor_fit_converges_on_sparse_skewed_cells(make):
    rng = np.random.default_rng(3)
    rows = (
        {name: str(rng.integers(8)) for name in factors.DIMENSIONS}
        | {
            name: round(10 ** rng.uniform(-1, 6), 2)
            for name in ("total_spend", "total_revenue")
        }
        for _ in range(40)
    )
    check_margins(factors.roas_factor_fit(make.master(*rows)))


def test_factor_fit_handles_high_cardinality_dimensions(make):
    rng = np.random.default_rng(4)
    rows = (
        {name: str(rng.integers(350)) for name in factors.DIMENSIONS}
        | {
            name: round(10 ** rng.uniform(2, 4), 2)
            for name in ("total_spend", "total_revenue")
        }
        for _ in range(2500)
    )
    check_margins(factors.roas_factor_fit(make.master(*rows, {"total_revenue": 0})))


@pytest.mark.parametrize(("passes", "max_vector_length"), [(20, 100), (20, 0)])
def test_attribution_matches_pandas_reference(
    spark, odd_dir, odd_master, passes, max_vector_length
):
    shares = segment_shares(
        Warehouse(spark, odd_dir).table("audience_segments"), odd_master
    )
    pdf = (
        shares.toArrow()
        .to_pandas()
        .astype({"total_spend": float, "total_revenue": float})
    )
    spend = (pdf["share"] * pdf["total_spend"]).groupby(pdf["segment"]).sum()
    rates = spend / spend
    for _ in range(passes):
        weight = pdf["share"] * pdf["segment"].map(rates)
        fraction = (
            weight / weight.groupby(pdf["campaign_id"]).transform("sum")
        ).fillna(0)
        rates = (fraction * pdf["total_revenue"]).groupby(pdf["segment"]).sum() / spend
    result = attribution.segment_attribution(shares, passes, max_vector_length)
    assert_same_rows(
        collect_rows(result), zip(spend.index, spend, rates * spend, rates, strict=True)
    )


def test_elasticity_controls_for_campaign_fixed_effects(make):
    varying_spend_rows = [
        {
            "campaign_id": name,
            "date": day(n),
            "spend_cents": size * n**2,
            "revenue_cents": gain * n,
        }
        for name, size, gain in [("C000", 100, 900), ("C001", 5000, 20)]
        for n in range(1, 6)
    ]
    flat_spend_rows = [
        {"campaign_id": "C002", "spend_cents": 70, "revenue_cents": n}
        for n in (1, 2, 3)
    ]
    campaigns = make.master({}, {}, {"channel": None})
    result = elasticity.spend_elasticity(
        campaigns, make.daily_totals(*varying_spend_rows, *flat_spend_rows)
    )
    assert_same_rows(collect_rows(result), [("Email", 2, 10, 0.5), (None, 1, 3, None)])


def test_media_mix_recovers_true_parameters_and_organic_revenue(make):
    true_params = [
        ("North", "Email", 0.3, 0.7, 0.0, 900),
        (None, "Email", 0.3, 0.7, 0.0, 400),
        ("North", "Display", 0.85, 0.5, 0.4, 3000),
        ("North", None, 0.6, 0.9, 0.4, 700),
    ]
    rng = np.random.default_rng(1)
    daily_rows = []
    true_contributions = {}
    for i, (region, channel, retention, saturation, baseline, scale) in enumerate(
        true_params
    ):
        spends = rng.integers(0, 900, 200) * (np.arange(200) % 50 < 35)
        reported_days = np.flatnonzero((spends > 0) | (np.arange(200) % 2 == 1))
        adstock = np.convolve(spends, (1 - retention) * retention ** np.arange(200))
        paid_revenue = (
            scale
            * (1 - baseline)
            * (adstock / spends[reported_days].mean()) ** saturation
        )
        true_contributions[region, channel] = paid_revenue[reported_days].sum()
        daily_rows += [
            {"campaign_id": f"C{i:03d}", "date": day(n), "spend_cents": 100 * spends[n]}
            | {"revenue_cents": round(100 * (scale * baseline + paid_revenue[n]))}
            for n in reported_days.tolist()
        ]
    campaigns = make.master(
        *({"region": row[0], "channel": row[1]} for row in true_params)
    )
    fit = media_mix.media_mix_model(
        campaigns, make.daily_totals(*daily_rows), day(170)
    ).collect()
    assert {row[:5] for row in fit} == {row[:5] for row in true_params}
    north_revenue = float(sum(row.revenue for row in fit if row.region))
    for row in fit:
        assert row.holdout_error < 1e-4 < 0.05 < row.no_spend_error
        assert row.contribution == pytest.approx(true_contributions[row[:2]], rel=1e-4)
        assert row.contribution / float(row.revenue) == pytest.approx(
            1 - row.baseline, abs=0.03
        )
        region_revenue = north_revenue if row.region else float(row.revenue)
        assert row.contribution_share == pytest.approx(
            row.contribution / region_revenue
        )
        average_roas = true_contributions[row[:2]] / float(row.spend)
        assert row.marginal_roas == pytest.approx(
            row.saturation * average_roas, rel=1e-4
        )


def test_campaigns_without_training_spend_count_in_contribution_but_not_holdout(make):
    metrics_by_campaign = {
        "C000": [(1, 100, 100), (2, 100, 200)],
        "C001": [(2, 100, 700)],
        "C002": [(1, 0, 50), (2, 100, 30)],
        "C003": [(1, 0, 20)],
    }
    daily_totals = make.daily_totals(
        *(
            {
                "campaign_id": name,
                "date": day(n),
                "spend_cents": spend,
                "revenue_cents": revenue,
            }
            for name, rows in metrics_by_campaign.items()
            for n, spend, revenue in rows
        )
    )
    campaigns = make.master({}, {}, {}, {})
    (row,) = media_mix.media_mix_model(
        campaigns, daily_totals, day(2), [0.5], [1.0], [0.0]
    ).collect()
    assert (row.campaigns, row.spend, row.revenue) == (4, 4, 11)
    assert row.contribution == pytest.approx(10.8)
    assert (row.holdout_error, row.no_spend_error) == pytest.approx((0.25, 0.5))


def test_media_mix_returns_finite_values_on_edge_case_data(spark, odd_dir):
    fit = queries.media_mix_model(spark, odd_dir).collect()
    assert len({(row.region, row.channel) for row in fit}) == len(fit) > 5
    assert all(
        0 <= value < np.inf for row in fit for value in row if isinstance(value, float)
    )


def test_clusters_are_compact_converged_and_deterministic(master):
    pdf = (
        clusters.campaign_clusters(master).orderBy("campaign_id").toArrow().to_pandas()
    )
    features = pdf[list(clusters.FEATURES)].to_numpy()
    labels = pdf["cluster_no"].to_numpy() - 1
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    np.testing.assert_allclose(pdf["centre_distance"], assigned_distances, atol=1e-9)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.6 * (points**2).sum()
    rerun = clusters.campaign_clusters(master.repartition(3)).orderBy("campaign_id")
    assert collect_column(rerun, "cluster_no") == pdf["cluster_no"].tolist()


def test_clusters_on_large_input_are_independent_of_partition_count(spark, settings):
    kpi_exprs = [
        f"pmod(xxhash64(id, '{name}'), 90) / 100 AS {name}"
        for name in clusters.FEATURES
    ]

    def run_clustering(num_partitions):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        df = spark.range(0, 60_000, 1, num_partitions).selectExpr(
            "string(id) AS campaign_id", *kpi_exprs
        )
        return clusters.campaign_clusters(df).toArrow().sort_by("campaign_id")

    assert run_clustering(2) == run_clustering(8)


@pytest.mark.parametrize("returns", [[1], [1, 1, 2], [1] * 50 + [2, 30, 1e3, 1e6]])
def test_few_distinct_points_each_get_a_cluster(make, returns):
    rows = clusters.campaign_clusters(
        make.master(*({"roas": r} for r in returns))
    ).collect()
    assert len({row.cluster_no for row in rows}) == len(set(returns))
    assert max(row.centre_distance for row in rows) < 1e-9


def area_under_curve(scores, labels):
    score_diffs = scores[labels][:, None] - scores[~labels]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_early_warning_beats_first_week_roas_baseline_on_holdout(spark, sample_dir):
    scored = queries.underperformer_early_warning(spark, sample_dir)
    roas, labels, risk = np.array(collect_rows(scored.drop("campaign_id"))).T
    labels = labels.astype(bool)
    auc = area_under_curve(risk, labels)
    assert auc > area_under_curve(-roas, labels)
    assert risk.mean() == pytest.approx(labels.mean(), abs=0.05)
    assert early_warning.evaluate_risk_scores(scored)["auc"] == pytest.approx(
        auc, abs=0.002
    )


def test_early_warning_has_no_label_or_feature_leakage(spark, odd_dir, odd_master):
    cutoff = queries.WARNING_CUTOFF
    daily_totals = Warehouse(spark, odd_dir).daily_totals()
    masked_flags = F.when(
        F.col("start_date") < cutoff, F.col("underperforming_flags")
    ).otherwise(3)
    first_week_totals = (
        daily_totals.join(odd_master, "campaign_id")
        .where("date BETWEEN start_date AND start_date + 6")
        .select(daily_totals.columns)
    )
    full_scores, masked_scores = (
        collect_rows(
            early_warning.underperformer_early_warning(*inputs, cutoff),
            "campaign_id",
            "risk",
        )
        for inputs in [
            (odd_master, daily_totals),
            (
                odd_master.withColumn("underperforming_flags", masked_flags),
                first_week_totals,
            ),
        ]
    )
    assert all(0 <= risk <= 1 for _, risk in full_scores)
    assert_same_rows(full_scores, masked_scores, tolerance=1e-6)


def test_early_warning_handles_empty_history(make):
    empty_totals = make.daily_totals()
    scored = early_warning.underperformer_early_warning(
        make.master({}), empty_totals, day(1)
    )
    assert collect_rows(scored) == [("C000", 0, False, 0.5)]


@pytest.mark.parametrize("start", [date(2024, 9, 4), queries.FORECAST_START])
def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, start):
    errors = forecast.forecast_errors(
        queries.channel_revenue_forecast(spark, sample_dir, start)
    )
    assert errors["forecast_error"] < errors["baseline_error"]


def test_forecast_has_no_future_data_leakage(spark, odd_dir, odd_master):
    start = queries.FORECAST_START
    daily_totals = Warehouse(spark, odd_dir).daily_totals()
    with_future, without_future = (
        collect_rows(
            forecast.channel_revenue_forecast(odd_master, df, start).drop(
                "actual_revenue"
            )
        )
        for df in (daily_totals, daily_totals.where(F.col("date") < start))
    )
    assert len(with_future) == 14 * len(
        set(collect_column(odd_master, "channel")) - {None}
    )
    assert all(0 <= row[-1] < np.inf for row in with_future)
    assert_same_rows(with_future, without_future)


def test_forecast_drops_to_zero_after_campaign_end_date(make):
    daily_rows = (
        {"campaign_id": "C000", "date": day(n), "revenue_cents": 10_000}
        for n in range(1, 31)
    )
    result = forecast.channel_revenue_forecast(
        make.master({}), make.daily_totals(*daily_rows), day(25)
    )
    revenue_rows = collect_rows(result.orderBy("date").drop("channel", "date"))
    assert revenue_rows[:6] == [(100, 100, 100)] * 6
    assert revenue_rows[8:] == [(0, 100, 0)] * 6


def test_forecast_uses_old_campaign_history_for_new_campaign(make):
    daily_rows = (
        {"campaign_id": "C000", "date": day(n), "revenue_cents": 10_000}
        for n in range(1, 31)
    )
    campaigns = make.master({}, {"start_date": day(300), "end_date": day(330)})
    result = forecast.channel_revenue_forecast(
        campaigns, make.daily_totals(*daily_rows), day(300)
    )
    assert collect_column(result, "forecast_revenue") == pytest.approx(
        [100] * 14, rel=0.1
    )


def test_forecast_extrapolates_ad_fatigue(make):
    flight = {"end_date": day(61), "duration_days": 60}
    daily_rows = (
        {
            "campaign_id": f"C{i:03d}",
            "date": day(n),
            "revenue_cents": round(1e4 * 0.993**n),
        }
        for i in range(100)
        for n in range(1, 61)
    )
    campaigns = make.master(*[flight] * 100)
    result = forecast.channel_revenue_forecast(
        campaigns, make.daily_totals(*daily_rows), day(45)
    )
    for actual, baseline, predicted in collect_rows(result.drop("channel", "date")):
        assert predicted == pytest.approx(float(actual), rel=0.03)
        assert float(baseline / actual) > 1.05


def test_uplift_adjusts_for_control_group_growth(make):
    multipliers = {"raised": 3, "control": 1, "renamed": 1, "too early": 9, "twice": 9}
    daily_rows = (
        {"campaign_id": name, "date": day(n)}
        | {"spend_cents": 100 * (multiplier if n > 15 else 1)}
        | {"revenue_cents": 1000 * (2 * multiplier if n > 15 else 1)}
        for name, multiplier in multipliers.items()
        for n in range(1, 31)
    )
    edits = make.edits(
        {"campaign_id": "raised", "edited_at": "2025-01-15 09:00", "budget_usd": 3000},
        {
            "campaign_id": "renamed",
            "edited_at": "2025-01-15 09:00",
            "campaign_name": "New",
        },
        {"campaign_id": "too early", "edited_at": "2025-01-03 09:00", "budget_usd": 5},
        {"campaign_id": "twice", "edited_at": "2025-01-15 09:00", "budget_usd": 5},
        {"campaign_id": "twice", "edited_at": "2025-01-18 09:00", "budget_usd": 6},
    )
    id_rows = [{"campaign_id": name} for name in multipliers]
    states = build_campaign_states(make.campaigns(*id_rows), edits)
    result = uplift.budget_change_uplift(
        make.master(*id_rows), make.daily_totals(*daily_rows), states
    )
    assert collect_rows(
        result.where("unmeasured IS NULL").drop("unmeasured", "control_errors")
    ) == [("raised", "Email", day(15), 1000, 3000, "raised", 30, 70, 420, 14, 280)]
    assert_same_rows(
        collect_rows(
            result.where("extra_revenue IS NULL"), "campaign_id", "unmeasured"
        ),
        [("too early", "not_mid_flight"), *[("twice", "other_change_nearby")] * 2],
    )
    summary = uplift.budget_change_summary(result)
    assert collect_rows(summary) == [("Email", "raised", 1, 14, 280, None, 20)]


def test_uplift_measures_each_separate_change_of_a_campaign(make):
    daily_rows = (
        {"campaign_id": name, "date": day(n), "spend_cents": 100}
        | {"revenue_cents": 300 if name == "A" and 10 < n <= 20 else 100}
        for name in "AB"
        for n in range(1, 31)
    )
    id_rows = [{"campaign_id": name, "channel": None} for name in "AB"]
    edits = make.edits(
        {"edited_at": "2025-01-10 09:00", "budget_usd": 3000},
        {"edited_at": "2025-01-20 09:00"},
    )
    states = build_campaign_states(make.campaigns(*id_rows), edits)
    result = uplift.budget_change_uplift(
        make.master(*id_rows), make.daily_totals(*daily_rows), states
    )
    assert dict(collect_rows(result, "direction", "extra_revenue")) == {
        "raised": 14,
        "cut": -14,
    }


def test_uplift_standard_error_includes_shared_control_variance(make):
    post_period_cents = [200] * 20 + [50, 150] * 40
    id_rows = [{"campaign_id": str(i)} for i in range(len(post_period_cents))]
    daily_rows = (
        row
        | {
            "date": day(n),
            "spend_cents": 100,
            "revenue_cents": cents if n > 15 else 100,
        }
        for row, cents in zip(id_rows, post_period_cents, strict=True)
        for n in range(1, 31)
    )
    change = {"edited_at": "2025-01-15 09:00", "budget_usd": 3000}
    states = build_campaign_states(
        make.campaigns(*id_rows), make.edits(*(row | change for row in id_rows[:20]))
    )
    result = uplift.budget_change_uplift(
        make.master(*id_rows), make.daily_totals(*daily_rows), states
    )
    # Growth has a standard deviation of 0.5 across the 80 controls, and is applied to
    # 20 treated campaigns with $7 of pre-period revenue each.
    stderr = uplift.budget_change_summary(result).first().extra_revenue_stderr
    assert stderr == pytest.approx(20 * 7 * 0.5 / 80**0.5, rel=0.4)


def test_uplift_returns_one_row_per_change_on_edge_case_data(spark, odd_dir):
    changes = queries.budget_change_uplift(spark, odd_dir).collect()
    assert len({(row.campaign_id, row.changed_on) for row in changes}) == len(changes)
    assert all((row.extra_revenue is None) == bool(row.unmeasured) for row in changes)
    eligible = [row for row in changes if row.unmeasured in (None, "no_controls")]
    assert eligible and all(0 < row.new_budget != row.old_budget for row in eligible)
