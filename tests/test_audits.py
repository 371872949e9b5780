"""Tests for the data quality audits of the raw tables."""

import pytest
from pyspark.sql import functions as F

from adtally.audits import feeds, labels, money, queries
from adtally.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_column, collect_rows


def test_reconciliation_matches_source_row_count_and_master_totals(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    reconciliation = queries.money_reconciliation(spark, odd_dir).collect()
    source_row_count = sum(
        warehouse.table(t).count() for t in ("ad_performance", "daily_conversions")
    )
    assert sum(row.row_count for row in reconciliation) == source_row_count
    published_usd = {
        row.source_name: row.clean_usd
        for row in reconciliation
        if row.fate == "published"
    }
    totals_df = warehouse.unflagged_master().agg(
        F.sum("total_spend"), F.sum("total_revenue")
    )
    assert [(published_usd["ads"], published_usd["conversions"])] == collect_rows(
        totals_df
    )


def test_unmatched_id_suggests_first_campaign_with_same_normalized_id(make):
    campaigns_df = make.campaigns(
        {"campaign_id": "a1"}, {"campaign_id": "A1", "budget_usd": 0}
    )
    ads_df = make.ads(
        *({"campaign_id": campaign_id} for campaign_id in ("A1", " a1", "B2", None))
    )
    unmatched_df = money.unmatched_facts(
        campaigns_df, ads_df, make.conversions({"campaign_id": "B2"})
    )
    assert_same_rows(
        collect_rows(unmatched_df, "campaign_id", "conversion_rows", "suggested_id"),
        [(" a1", 0, "A1"), ("B2", 1, None)],
    )


def test_duplicate_detection_ignores_received_at_and_distinguishes_null_from_zero(make):
    ads_df = make.ads(
        {}, {"received_at": "2025-03-01"}, {"spend_usd": 0}, {"spend_usd": None}
    )
    duplicates_df = feeds.summarize_duplicate_facts(
        ads_df, make.conversions({}, {"avg_order_value": 1})
    )
    assert collect_rows(duplicates_df) == [("ads", "A", 4, 1, 400, 200)]


@pytest.mark.parametrize(
    ("row", "status"),
    [
        ({"avg_order_value": 60.01}, "ok"),
        ({"avg_order_value": 59.98}, "differs"),
        ({"revenue_usd": None}, "missing"),
        ({"conversions": None, "revenue_usd": None, "avg_order_value": 0}, "ok"),
    ],
)
def test_order_value_audit_allows_one_cent_tolerance(make, row, status):
    assert collect_column(feeds.order_value_audit(make.conversions(row)), "status") == [
        status
    ]


def test_label_variants_normalize_case_and_whitespace_but_not_accents(make):
    spellings = ["Café fans", "Café fans", " CAFÉ\t fans", "Cafe fans"]
    segments_df = make.segments(*({"segment": name} for name in spellings))
    variants_df = labels.label_variants(make.campaigns(), segments_df)
    assert dict(collect_rows(variants_df, "label", "usual_label")) == {
        spellings[0]: spellings[0],
        spellings[2]: spellings[0],
        spellings[3]: spellings[3],
    }
