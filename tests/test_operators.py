"""Test the transformations from raw rows to the master table against hand-computed results."""

import logging
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from adtally.operators import (
    classification,
    cleaning,
    master,
    planning,
    rollup,
    validation,
)
from adtally.rules import KPI_DECIMAL_PLACES
from adtally.sources import schemas
from adtally.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def compute_totals(ads, conversions):
    activity = rollup.union_activity(
        cleaning.clean_ads(ads), cleaning.clean_conversions(conversions)
    )
    return rollup.campaign_rollup(activity)


def compute_kpis(make, ads, conversions):
    totals = compute_totals(make.ads(*ads), make.conversions(*conversions))
    return master.campaign_kpis(cleaning.clean_campaigns(make.campaigns({})), totals)


def test_clean_campaigns_keeps_positive_budgets_regardless_of_dates(make):
    unfunded_rows = ({"budget_usd": budget} for budget in (0, -1, None))
    campaigns = make.campaigns(
        *unfunded_rows, {"end_date": "2024-12-30"}, {"start_date": None}
    )
    assert collect_column(cleaning.clean_campaigns(campaigns), "duration_days") == [
        -2,
        None,
    ]


def test_ctr_limit_applies_after_rounding(make):
    ads = make.ads(
        *({"impressions": 100_000, "clicks": n} for n in (50_004, 50_010, None, -1))
    )
    assert collect_column(cleaning.clean_ads(ads), "clicks") == [50_004, -1]


def test_ad_drop_reason_is_consistent_with_clean_ads(spark, odd_dir):
    ads = Warehouse(spark, odd_dir).table("ad_performance")
    valid_ads = ads.filter(cleaning.ad_drop_reason().isNull())
    assert_same_rows(
        collect_rows(valid_ads), collect_rows(cleaning.clean_ads(ads).drop("ctr"))
    )


def test_negative_revenue_is_clamped_to_zero_and_null_is_preserved(make):
    conversions = make.conversions(
        {"revenue_usd": -5}, {"revenue_usd": None, "avg_order_value": None}
    )
    cleaned = cleaning.clean_conversions(conversions)
    assert collect_rows(cleaned, "revenue_usd", "avg_order_value") == [
        (0, 60),
        (None, 0),
    ]


@pytest.mark.parametrize(
    ("table", "clean"),
    [
        ("campaigns", cleaning.clean_campaigns),
        ("ad_performance", cleaning.clean_ads),
        ("daily_conversions", cleaning.clean_conversions),
    ],
)
def test_cleaning_is_idempotent(spark, odd_dir, table, clean):
    cleaned = clean(Warehouse(spark, odd_dir).table(table))
    assert collect_rows(clean(cleaned)) == collect_rows(cleaned)


def test_duplicate_dates_are_summed_but_count_as_one_active_day(make):
    totals = compute_totals(
        make.ads({}, {}, {"date": None, "clicks": 20}),
        make.conversions(
            {"avg_order_value": 100}, {"avg_order_value": None}, {"campaign_id": "B"}
        ),
    )
    assert collect_rows(totals) == [("A", 3000, 120, 600, 0.04, 1, 10, 600, 50.0)]


def test_active_days_are_exact_across_blocks_and_before_unix_epoch(make):
    days = [date(1969, 6, 1) + timedelta(offset) for offset in range(400) if offset % 7]
    totals = compute_totals(
        make.ads(*({"date": day} for day in days * 2)), make.conversions()
    )
    assert collect_column(totals, "active_days") == [len(days)]


@pytest.mark.parametrize(
    ("ads", "conversions", "expected"),
    [
        ([{}], [{}], (0.05, 0.1, 4, 40, 1.5, 50, 200, 6)),
        ([{}], [], (0.05, 0, 4, None, 0, -100, 200, 0)),
        ([{"clicks": 0}], [{}], (0, None, None, 40, 1.5, 50, 200, None)),
        ([], [{}], (None,) * 8),
    ],
    ids=["ordinary", "no orders", "no clicks", "no ads"],
)
def test_kpis_match_expected_values(make, ads, conversions, expected):
    assert collect_rows(compute_kpis(make, ads, conversions), *KPI_DECIMAL_PLACES) == [
        expected
    ]


def test_tier_upper_bounds_are_inclusive_and_flag_threshold_is_exclusive(make):
    kpis = make.master(*({"roas": roas} for roas in (0.5, 1.49, 1.5, 3.0, 3.01, None)))
    assert collect_rows(
        master.classify_campaigns(kpis), "performance_tier", "underperforming_flags"
    ) == [
        ("Poor", 1),
        ("Below Average", 1),
        ("Below Average", 0),
        ("Good", 0),
        ("Excellent", 0),
        ("Poor", 0),
    ]


def test_thresholds_interpolate_and_ignore_null_rates(make):
    kpis = make.master(*({"ctr": ctr, "cvr": None} for ctr in (1, 2, 3, 4, None)))
    assert collect_rows(classification.threshold_summary(kpis)) == [
        (1.75, None, 4, 0, 1, 0)
    ]


def test_flag_thresholds_are_configurable(make):
    kpis = make.master({"ctr": 0.01}, {"ctr": 0.02}, {"ctr": 0.03})
    flagged = classification.with_flags(kpis, quantile=0.75, min_roas=2.5)
    assert collect_column(flagged, "underperforming_flags") == [2, 2, 1]


def test_quarantine_reason_is_first_failed_check(make):
    ids = [None, "twice", "twice", "silent", "negative", "eager", "A"]
    campaigns = make.campaigns(
        *({"campaign_id": name} for name in ids), {"budget_usd": 0}
    )
    totals = compute_totals(
        make.ads(
            {}, {"campaign_id": "negative", "clicks": -9}, {"campaign_id": "eager"}
        ),
        make.conversions(
            {"campaign_id": "negative"}, {"campaign_id": "eager", "conversions": 51}
        ),
    )
    result = master.with_quarantine_reason(cleaning.clean_campaigns(campaigns), totals)
    reasons = ["missing_id", "repeated_id", "repeated_id", "no_clean_ads"]
    reasons += ["ctr_out_of_range", "cvr_out_of_range", None]
    assert_same_rows(
        collect_rows(result, "campaign_id", "reason"), zip(ids, reasons, strict=True)
    )


def test_full_master_matches_non_quarantined_rows(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    totals = rollup.campaign_rollup(warehouse.activity())
    valid_df = master.get_valid_rows(
        master.with_quarantine_reason(warehouse.clean_campaigns(), totals)
    )
    master_df = warehouse.full_master()
    assert master_df.schema.simpleString() == schemas.MASTER.simpleString()
    assert_same_rows(
        collect_rows(master_df),
        collect_rows(master.classify_campaigns(valid_df)),
        tolerance=0,
    )


def test_validation_reports_violation_count_per_check(make):
    invalid_df = make.master(
        {"total_spend": None, "total_revenue": None, "ctr": None, "cvr": None},
        {"total_spend": -1, "ctr": 1.0, "cvr": 1.0001},
        *[{"campaign_id": None}] * 4,
    )
    with pytest.raises(
        validation.ValidationError, match="No negative spend.*No dup"
    ) as exc_info:
        validation.validate_master(invalid_df)
    assert collect_rows(exc_info.value.report) == [
        ("No negative spend", 2, "FAIL"),
        ("No negative revenue", 1, "FAIL"),
        ("CTR between 0 and 1", 0, "PASS"),
        ("CVR between 0 and 1", 1, "FAIL"),
        ("No duplicate campaigns", 3, "FAIL"),
        ("ROAS is numeric", 0, "PASS"),
    ]


def test_string_typed_roas_fails_validation(make):
    with pytest.raises(validation.ValidationError, match="ROAS is numeric"):
        validation.validate_master(make.master({}).withColumn("roas", F.lit("2.0")))


def test_all_duplicate_keys_are_saved_and_count_is_logged(make, tmp_path, caplog):
    duplicate_rows = [{"campaign_id": str(i)} for i in range(41)]
    with caplog.at_level(logging.WARNING):
        report = validation.report_duplicate_keys(
            make.campaigns({}, *duplicate_rows * 2), str(tmp_path)
        )
    assert dict(collect_rows(report)) == {
        row["campaign_id"]: 2 for row in duplicate_rows
    }
    assert (
        f"41 values of campaign_id repeat; they are listed in {tmp_path}" in caplog.text
    )


def test_standard_ids_are_zero_padded_and_never_truncated(make):
    ids = ["c7-12", "CAMP_1000", "none", "1" * 19]
    labels = planning.campaign_labels(
        make.campaigns(*({"campaign_id": name} for name in ids))
    )
    assert collect_rows(labels, "standard_id", "standard_name") == [
        ("CAMP_007", "North Email Upsell #7"),
        ("CAMP_1000", "North Email Upsell #1000"),
        (None, None),
        (None, None),
    ]


def test_calendar_excludes_end_date_and_skips_inverted_date_ranges(make):
    campaigns = make.campaigns({"end_date": "2025-01-03"}, {"end_date": "2024-12-30"})
    assert collect_rows(
        planning.campaign_calendar(cleaning.clean_campaigns(campaigns))
    ) == [
        ("A", date(2025, 1, 1), 1, 500),
        ("A", date(2025, 1, 2), 2, 500),
    ]
