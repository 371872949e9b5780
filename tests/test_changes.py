"""Tests for applying duplicate or out-of-order edits, restatements and loads to stored tables."""

from datetime import datetime
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from adtally.changes import history, queries
from adtally.changes.campaign_table import CampaignTable
from adtally.changes.hindsight import MasterHistory
from adtally.changes.restatements import AdTable
from adtally.changes.rollup_store import RollupStore
from adtally.crosscheck import sql_for, inline_dependencies
from adtally.operators.cleaning import clean_ads
from adtally.warehouse import Warehouse
from tests.support.compare import (
    arrow_rows,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)


def test_edit_merge_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    table = CampaignTable(spark, str(tmp_path))
    table.load(warehouse.unambiguous_campaigns())
    for batch_filter in ("edit_id >= 70", "edit_id < 70", "edit_id BETWEEN 40 AND 99"):
        table.merge(warehouse.table("campaign_edits").filter(batch_filter))
    assert_matches_sql(table.read(), sql_for("campaign_upsert"), odd_dir)


def test_restatement_merge_handles_out_of_order_and_overlapping_batches(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    table = AdTable(spark, str(tmp_path))
    table.load(warehouse.table("ad_performance"))
    for batch_filter in (
        "restatement_id >= 60",
        "restatement_id < 60",
        "restatement_id < 5",
    ):
        table.merge(warehouse.table("ad_restatements").filter(batch_filter))
    assert_matches_sql(table.read(), sql_for("ad_restatement_merge"), odd_dir)
    with pytest.raises(FileExistsError):
        table.load(warehouse.table("ad_performance"))


@pytest.mark.parametrize(
    "job",
    [queries.campaign_upsert, queries.ad_restatement_merge, queries.campaign_history],
)
def test_job_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, odd_dir, str(tmp_path)))
    assert_same_rows(collect_rows(job(spark, odd_dir, str(tmp_path))), first_run_rows)


def test_incremental_loads_match_full_rollup_and_skip_duplicates(
    spark, odd_dir, tmp_path
):
    warehouse = Warehouse(spark, odd_dir)
    fact_dfs = [
        warehouse.table(name) for name in ("ad_performance", "daily_conversions")
    ]
    store = RollupStore(spark, str(tmp_path))
    applied = [
        store.apply(
            f"load-{n}", *(df.filter(f"day(received_at) % 3 = {n}") for df in fact_dfs)
        )
        for n in (0, 1, 1, 2, 0)
    ]
    assert applied == [True, True, False, True, False]
    assert store.applied_loads() == ["load-0", "load-1", "load-2"]
    assert_matches_sql(store.read(), sql_for("campaign_rollup"), odd_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_history_skips_noop_edits_and_leaves_validity_gap_after_delete(make):
    changes = [
        (2, {}),
        (3, {"budget_usd": 1}),
        (3, {"budget_usd": None}),
        (4, {"budget_usd": None}),
        (5, {"is_deleted": True}),
        (6, {"is_deleted": True}),
        (7, {"budget_usd": None}),
    ]
    edits_df = make.edits(
        *(
            {"edit_id": edit_id, "edited_at": f"2025-01-0{day}"} | change
            for edit_id, (day, change) in enumerate(changes)
        )
    )
    versions_df = history.build_campaign_history(
        history.build_campaign_states(make.campaigns({}), edits_df)
    )
    assert collect_rows(
        versions_df.orderBy("version_no"), "budget_usd", "valid_from", "valid_to"
    ) == [
        (1000, None, datetime(2025, 1, 3)),
        (None, datetime(2025, 1, 3), datetime(2025, 1, 5)),
        (None, datetime(2025, 1, 7), None),
    ]


@pytest.mark.parametrize(
    ("edited_at", "channel"),
    [("2025-01-01 00:00", "Display"), ("2025-01-01 00:00:01", "Email")],
)
def test_as_of_join_uses_version_valid_at_start_of_day(make, edited_at, channel):
    edits_df = make.edits({"edited_at": edited_at, "channel": "Display"})
    states_df = history.build_campaign_states(make.campaigns({}), edits_df)
    spend_df = history.spend_by_channel_as_of(states_df, clean_ads(make.ads({})))
    assert collect_rows(spend_df) == [("2025-01", True, channel, 1, 1, 200)]


def classify_with_sql(data_dir):
    sql = """-- uses: campaign_master
        SELECT campaign_id, total_spend, roas, underperforming_flags, performance_tier
        FROM campaign_master"""
    return {
        row[0]: row[1:]
        for row in arrow_rows(run_sql(inline_dependencies(sql), data_dir))
    }


def test_restatement_impact_matches_diff_of_fully_recomputed_masters(
    spark, odd_dir, tmp_path
):
    restated_dir = copytree(odd_dir, str(tmp_path / "restated"))
    merged_ads = run_sql(sql_for("ad_restatement_merge"), odd_dir)
    pq.write_table(merged_ads, Path(restated_dir, "ad_performance.parquet"))
    old = classify_with_sql(odd_dir)
    new = classify_with_sql(restated_dir)
    expected = []
    for campaign_id in old.keys() | new.keys():
        if old.get(campaign_id) != new.get(campaign_id):
            change_type = (
                "added"
                if campaign_id not in old
                else "changed" if campaign_id in new else "removed"
            )
            pairs = zip(
                old.get(campaign_id, [None] * 4),
                new.get(campaign_id, [None] * 4),
                strict=True,
            )
            expected.append(
                (campaign_id, change_type, *(value for pair in pairs for value in pair))
            )
    assert {row[1] for row in expected} == {"added", "changed", "removed"}
    assert_same_rows(collect_rows(queries.restatement_impact(spark, odd_dir)), expected)


def test_single_month_backfill_leaves_other_months_unchanged(spark, make, tmp_path):
    table = MasterHistory(spark, str(tmp_path))
    ads_df = make.ads(
        {}, {"received_at": "2025-02-01"}, {"received_at": "2025-03-31", "spend_usd": 0}
    )

    def backfill(*edits, month=None):
        states_df = history.build_campaign_states(
            make.campaigns({}), make.edits(*edits)
        )
        table.backfill(states_df, ads_df, make.conversions({}), month)
        return collect_rows(
            table.read().orderBy("month"), "month", "budget_usd", "total_spend"
        )

    monthly_rows = [
        ("2025-01", 1000, 200),
        ("2025-02", 1000, 400),
        ("2025-03", 1000, 400),
    ]
    assert backfill() == backfill() == monthly_rows
    rebuilt_rows = backfill({"budget_usd": 7}, month="2025-02")
    assert rebuilt_rows == [monthly_rows[0], ("2025-02", 7, 400), monthly_rows[2]]
    assert collect_rows(table.read("2025-02"), "active_days", "previous_tier") == [
        (1, "Below Average")
    ]
    assert backfill({"is_deleted": True}, month="2025-02") == [
        monthly_rows[0],
        monthly_rows[2],
    ]
