"""Tests for the streaming jobs, stopping and restarting them between micro-batches."""

from datetime import date, datetime
from itertools import count

import pytest

from adtally.sources.versioned import VersionedFolder
from adtally.streaming.alerts import BudgetAlertJob, find_budget_crossings
from adtally.streaming.change_log import CampaignChangeLogJob
from adtally.streaming.ingest import AdDeduplicationJob, ExportIngestJob
from adtally.streaming.job import read_feed
from adtally.streaming.totals import (
    WeeklyChannelTotalsJob,
    LiveCampaignKpiJob,
    SpendRevenueMatchJob,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.frames import export_file, write_table

AD_HEADER = "campaign_id,date,impressions,clicks,spend_usd"


class StreamHarness:
    """An input directory that tests write files to, and the streaming DataFrame that reads it."""

    def __init__(self, spark, tmp_path, table):
        self._folder = tmp_path / table
        self._table = table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_feed(spark, str(self._folder), table, max_files_per_batch=1)

    def deliver(self, *rows):
        write_table(self._folder / f"{next(self._numbers)}.parquet", self._table, rows)


@pytest.fixture
def ads(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "ad_performance")


@pytest.fixture
def conversions(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "daily_conversions")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash_after(tmp_path):
    """Return a helper that simulates a crash just after a query's last write.

    It waits for the query to finish, then deletes the latest commit from the checkpoint.
    """

    def run(query):
        query.awaitTermination()
        commits_dir = tmp_path / "out" / "checkpoint" / "commits"
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)

    return run


def test_drops_duplicates_regardless_of_lateness(spark, ads, output_dir, crash_after):
    job = AdDeduplicationJob(spark, output_dir)
    null_key_row = {"campaign_id": None, "date": None}
    ads.deliver({}, {}, null_key_row, {"spend_usd": 0})
    crash_after(job.start(ads.stream))
    ads.deliver({"received_at": "2031-01-01"}, null_key_row, {"clicks": 51})
    job.start(ads.stream).awaitTermination()
    actual = collect_rows(job.read(), "campaign_id", "ctr")
    assert_same_rows(actual, [("A", 0.05), (None, 0.05), ("A", 0.051)])


def test_counts_conversions_that_arrive_before_first_ad(
    spark, ads, conversions, output_dir, crash_after
):
    job = LiveCampaignKpiJob(spark, output_dir)
    conversions.deliver({}, {"campaign_id": "no ads"})
    ads.deliver({"campaign_id": "B"})
    crash_after(job.start(ads.stream, conversions.stream))
    assert collect_column(job.read(), "campaign_id") == ["B"]
    ads.deliver({"spend_usd": 50})
    ads.deliver({"spend_usd": 50, "date": None})
    job.start(ads.stream, conversions.stream).awaitTermination()
    assert collect_rows(job.read().orderBy("campaign_id")) == [
        ("A", 2000, 100, 100, 5, 300, 0.05, 0.05, 20, 3, False, "Good"),
        ("B", 1000, 50, 200, 0, 0, 0.05, 0, None, 0, True, "Poor"),
    ]


def test_micro_batch_writes_only_affected_campaigns(
    spark, ads, conversions, output_dir, crash_after
):
    job = LiveCampaignKpiJob(spark, output_dir)
    ads.deliver(*({"campaign_id": name} for name in "ABCDE"))
    crash_after(job.start(ads.stream, conversions.stream))
    ads.deliver({})
    job.start(ads.stream, conversions.stream).awaitTermination()
    part_paths = VersionedFolder(spark, job.table_dir).parts("rows")
    assert [spark.read.parquet(path).count() for path in part_paths] == [5, 1]
    assert collect_column(job.read().orderBy("campaign_id"), "total_spend") == [
        400,
        200,
        200,
        200,
        200,
    ]


def test_each_edit_is_logged_once_with_its_effect(
    spark, make, tmp_path, output_dir, crash_after
):
    job = CampaignChangeLogJob(spark, output_dir)
    edits = StreamHarness(spark, tmp_path, "campaign_edits")
    deletion = {"edit_id": 3, "edited_at": "2025-01-20", "is_deleted": True}
    edits.deliver({"edit_id": 1}, {"edit_id": 2, "budget_usd": 5}, deletion, deletion)
    crash_after(job.start(edits.stream, make.campaigns({}, {"campaign_id": "B"})))
    edits.deliver(deletion, {"edit_id": 4}, {"edit_id": 5, "edited_at": "2025-01-20"})
    job.start(edits.stream, make.campaigns()).awaitTermination()
    assert collect_rows(
        job.read().orderBy("edit_id"), "effect", "budget_before", "budget_after"
    ) == [
        ("unchanged", 1000, 1000),
        ("updated", 1000, 5),
        ("deleted", 5, None),
        ("stale", None, None),
        ("inserted", None, 1000),
    ]
    assert_same_rows(
        collect_rows(job.campaigns()),
        collect_rows(make.campaigns({}, {"campaign_id": "B"})),
    )


def test_flushed_alert_is_not_updated_or_emitted_again(
    spark, make, ads, output_dir, crash_after
):
    job = BudgetAlertJob(spark, output_dir, keep_versions=1)
    campaigns = make.campaigns({})
    ads.deliver({"spend_usd": 800})
    crash_after(job.start(ads.stream, campaigns))
    assert collect_rows(job.read()) == []
    job.flush(campaigns)
    ads.deliver({"spend_usd": 50}, {"spend_usd": 50, "received_at": "2025-01-03"})
    job.start(ads.stream, campaigns).awaitTermination()
    assert collect_rows(job.read(), "level_pct", "spend_at_alert") == [(80, 800)]


def test_weekly_window_closes_fourteen_days_after_week_start(
    spark, make, ads, output_dir, crash_after
):
    job = WeeklyChannelTotalsJob(spark, output_dir)
    campaigns = make.campaigns({})
    ads.deliver({}, {"campaign_id": "unlisted"}, {"campaign_id": None}, {"date": None})
    crash_after(job.start(ads.stream, campaigns))
    ads.deliver({"received_at": "2025-01-12 23:59:59"}, {"received_at": "2025-01-13"})
    job.start(ads.stream, campaigns).awaitTermination()
    assert collect_rows(job.read().orderBy("channel")) == [
        (None, date(2024, 12, 30), 2, 2000, 100, 400, 0, 0),
        ("Email", date(2024, 12, 30), 2, 2000, 100, 400, 1, 200),
    ]


def test_joins_spend_and_conversions_across_batches(
    spark, ads, conversions, output_dir, crash_after
):
    job = SpendRevenueMatchJob(spark, output_dir)
    ads.deliver(
        {}, {}, {"campaign_id": "B"}, {"campaign_id": "D", "date": "2030-01-01"}
    )
    crash_after(job.start(ads.stream, conversions.stream))
    conversions.deliver(
        {},
        {"received_at": "2025-01-08 23:59:59"},
        {"campaign_id": "B", "received_at": "2025-01-09"},
        {"campaign_id": "C", "conversions": None, "revenue_usd": None},
    )
    job.start(ads.stream, conversions.stream).awaitTermination()
    assert collect_rows(job.read().drop("date").orderBy("campaign_id")) == [
        ("A", 400, 10, 600, "matched"),
        ("B", 200, None, None, "ads_only"),
        ("C", None, 0, 0, "conversions_only"),
        ("D", 200, None, None, "ads_only"),
    ]


def test_alert_is_emitted_once_when_timestamp_spans_batches(
    spark, make, ads, output_dir, crash_after
):
    job = BudgetAlertJob(spark, output_dir)
    campaigns = make.campaigns({}, {"campaign_id": "B", "budget_usd": 10})
    noon = datetime(2025, 1, 2, 12)
    later = datetime(2025, 1, 2, 12, 30)
    ads.deliver({"spend_usd": 600}, {"campaign_id": "B"}, {"received_at": noon})
    crash_after(job.start(ads.stream, campaigns))
    assert collect_column(job.read(), "campaign_id") == ["B", "B"]
    ads.deliver({"received_at": noon, "spend_usd": 50}, {"received_at": later})
    ads.deliver(
        {"received_at": "2025-02-01"}, {"campaign_id": "B", "received_at": "2025-02-01"}
    )
    job.start(ads.stream, campaigns).awaitTermination()
    assert collect_rows(job.read().orderBy("campaign_id", "level_pct")) == [
        ("A", 80, noon, 850, 1000),
        ("A", 100, later, 1050, 1000),
        ("B", 80, datetime(2025, 1, 2), 200, 10),
        ("B", 100, datetime(2025, 1, 2), 200, 10),
    ]


@pytest.mark.parametrize("crowded_rows", [10, 10_000])
def test_budget_crossing_within_burst_has_microsecond_precision(
    spark, make, crowded_rows
):
    burst_df = spark.range(1, 3000).selectExpr(
        "'A' AS campaign_id",
        "TIMESTAMP_NTZ '2025-01-02' + id * INTERVAL 1001 MICROSECONDS AS received_at",
        "50 AS cents",
    )
    alerts = find_budget_crossings(
        burst_df, make.campaigns({}), crowded_rows=crowded_rows
    )
    assert collect_rows(alerts.orderBy("level_pct"), "alert_at", "spend_at_alert") == [
        (datetime(2025, 1, 2, 0, 0, 1, 601_600), 800),
        (datetime(2025, 1, 2, 0, 0, 2, 2000), 1000),
    ]


def test_export_lines_are_parsed_or_quarantined_exactly_once(
    spark, tmp_path, output_dir, crash_after
):
    job = ExportIngestJob(spark, output_dir)
    lines = StreamHarness(spark, tmp_path, "export_lines")
    # The second record is intentionally malformed.
    lines.deliver(*export_file("one", "ads", AD_HEADER, "A,,7.0,,", "A,,7k,,"))
    crash_after(job.start(lines.stream, "ads"))
    lines.deliver(
        *export_file("two", "ads", AD_HEADER, "B,,8,,"), *export_file("x", "x", "", "y")
    )
    job.start(lines.stream, "ads").awaitTermination()
    loaded = collect_rows(job.store.table("ads"), "file_name", "impressions")
    assert_same_rows(loaded, [("one", 7), ("two", 8)])
    assert collect_rows(job.store.quarantine(), "line_no", "reason") == [
        (3, "bad_number")
    ]


def test_watch_continuously_ingests_raw_files_from_directory(
    spark, tmp_path, output_dir
):
    job = ExportIngestJob(spark, output_dir, interval="100 milliseconds")
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    query = job.watch(str(landing_dir), "ads")
    try:
        for name in ("A", "B"):
            (tmp_path / "draft").write_text(f"{AD_HEADER}\n\n{name},,1,,\n")
            (tmp_path / "draft").rename(landing_dir / f"{name}_ads.csv")
            query.processAllAvailable()
    finally:
        query.stop()
    loaded = collect_rows(job.store.table("ads"), "campaign_id", "line_no")
    assert_same_rows(loaded, [("A", 3), ("B", 3)])
