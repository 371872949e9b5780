"""Test the jobs end to end, starting from synthetic CSV source files."""

from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pandas as pd
import pyarrow.parquet as pq
import pytest

from adtally.operators.validation import ValidationError
from adtally.plans import publishing, report_packs
from adtally.plans.master_job import run_master_job, strict_run_report
from adtally.plans.master_runs import MasterRunManager
from adtally.plans.publishing import publish_master, read_master, read_quarantine
from adtally.plans.reporting_table import ReportingTable
from adtally.sources.versioned import VersionedFolder
from adtally.warehouse import Warehouse
from tests.support.compare import (
    arrow_rows,
    assert_same_rows,
    collect_column,
    collect_rows,
)
from tests.support.csv_sources import CAMPAIGN_WITHOUT_ADS, SOURCES, write_sources


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "published")


@pytest.fixture
def table(spark, tmp_path):
    return ReportingTable(
        spark, str(tmp_path / "it's a table"), f"master_{uuid4().hex}"
    )


def test_strict_run_publishes_master_and_reports_table_shapes(
    spark, tmp_path, output_dir
):
    run = run_master_job(spark, write_sources(tmp_path / "in"), output_dir, strict=True)
    assert run.shapes == {
        "campaigns": (3, 8),
        "clean_campaigns": (2, 9),
        "ad_performance": (4, 5),
        "clean_ads": (3, 6),
        "daily_conversions": (1, 5),
        "clean_conversions": (1, 5),
        "audience_segments": (1, 4),
        "master": (2, 30),
    }
    assert run.underperformers == 1
    master = read_master(spark, output_dir).orderBy("campaign_id")
    assert collect_rows(master, "campaign_name", "roas", "underperforming_flags") == [
        ('Sale, "big"\nand bold', 4, 0),
        ("Launch", 0, 3),
    ]


def test_failed_validation_preserves_previous_master(spark, make, tmp_path, output_dir):
    publish_master(make.master({}), VersionedFolder(spark, output_dir))
    files_before = sorted(Path(output_dir).rglob("*"))
    source_dir = write_sources(
        tmp_path / "in", campaigns=[*SOURCES["campaigns"], CAMPAIGN_WITHOUT_ADS]
    )
    report = strict_run_report(spark, source_dir, output_dir)
    assert collect_rows(
        report.where("status = 'FAIL'"), "check_name", "rows_written"
    ) == [
        ("No negative spend", 0),
        ("No negative revenue", 0),
    ]
    assert sorted(Path(output_dir).rglob("*")) == files_before


def test_default_run_quarantines_campaigns_without_ads(spark, tmp_path, output_dir):
    source_dir = write_sources(
        tmp_path / "in", campaigns=[*SOURCES["campaigns"], CAMPAIGN_WITHOUT_ADS]
    )
    run_master_job(spark, source_dir, output_dir)
    assert sorted(collect_column(read_master(spark, output_dir), "campaign_id")) == [
        "A",
        "B",
    ]
    quarantined = read_quarantine(spark, output_dir)
    assert collect_rows(quarantined, "campaign_id", "reason") == [("C", "no_clean_ads")]


@pytest.mark.parametrize(
    "emptied",
    [["campaigns"], ["ad_performance", "daily_conversions"], list(SOURCES)],
    ids=["no campaigns", "no facts", "nothing"],
)
def test_empty_sources_produce_empty_master(spark, tmp_path, output_dir, emptied):
    source_dir = write_sources(tmp_path / "in", **dict.fromkeys(emptied, ()))
    shapes = run_master_job(spark, source_dir, output_dir).shapes
    expected = {
        name: 0 if name in emptied else len(lines) for name, lines in SOURCES.items()
    }
    assert {name: shapes[name].rows for name in SOURCES} == expected
    assert collect_rows(read_master(spark, output_dir)) == []


def test_malformed_date_fails_run_even_if_cleaning_drops_the_row(
    spark, tmp_path, output_dir
):
    source_dir = write_sources(tmp_path / "in", ad_performance=["A,someday,0,0,0"])
    with pytest.raises(Exception, match="unreadable date: someday"):
        run_master_job(spark, source_dir, output_dir)
    with pytest.raises(FileNotFoundError):
        read_master(spark, output_dir)


def test_excel_serial_date_fails_run_and_preserves_previous_master(
    spark, make, tmp_path, output_dir
):
    publish_master(make.master({}), VersionedFolder(spark, output_dir))
    source_dir = write_sources(
        tmp_path / "in", campaigns=["A,Sale,Email,Upsell,North,45678,,500"]
    )
    with pytest.raises(Exception, match="unreadable start_date: 45678"):
        strict_run_report(spark, source_dir, output_dir)
    assert collect_column(read_master(spark, output_dir), "campaign_id") == ["C000"]


def test_interrupted_publish_is_atomic_and_needs_no_cleanup(
    spark, make, output_dir, monkeypatch
):
    output = VersionedFolder(spark, output_dir)
    publish_master(make.master({"campaign_id": "old"}), output)
    original_write_csv = publishing.write_csv

    def write_and_exit(df, path):
        original_write_csv(df, path)
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(publishing, "write_csv", write_and_exit)
        publish_master(make.master({"campaign_id": "lost"}), output)
    assert collect_column(read_master(spark, output_dir), "campaign_id") == ["old"]
    publish_master(make.master({"campaign_id": "new"}), output)
    assert collect_column(read_master(spark, output_dir), "campaign_id") == ["new"]


def test_published_master_round_trips_exactly(spark, odd_dir, output_dir):
    master = Warehouse(spark, odd_dir).full_master()
    publish_master(master, VersionedFolder(spark, output_dir))
    assert_same_rows(
        collect_rows(read_master(spark, output_dir)), collect_rows(master), tolerance=0
    )


def test_rows_exceeding_column_limits_are_stored_unmodified_as_rejects(make, table):
    valid_row = {
        "campaign_name": "\U0001f3af" * 100,
        "avg_daily_ctr": 0.03135,
        "cpa": None,
    }
    table.load(
        make.master(
            valid_row,
            {"region": " " * 21},
            {"roas": 1e6},
            {"total_conversions": 2**31, "roas": 1e6},
        )
    )
    assert collect_rows(table.read(), "campaign_id", "avg_daily_ctr") == [
        ("C000", Decimal("0.0314"))
    ]
    assert_same_rows(
        collect_rows(table.rejected(), "misfit_column", "roas"),
        [("region", 2.0), ("roas", 1e6), ("total_conversions", 1e6)],
    )


def test_table_reload_keeps_one_current_row_per_key(spark, make, table):
    for roas in (1, 1, 3):
        table.load(make.master({"roas": roas}))
        assert collect_rows(spark.sql(f"SELECT roas FROM {table.name}")) == [(roas,)]


@pytest.mark.parametrize("ids", [["A", "A"], [None]])
def test_table_load_fails_on_duplicate_or_null_key(spark, make, table, ids):
    with pytest.raises(ValidationError, match="campaign_id"):
        table.load(make.master(*({"campaign_id": name} for name in ids)))
    assert not spark.catalog.tableExists(table.name)


def test_sql_pack_writes_each_report_from_loaded_rows(
    spark, odd_dir, table, output_dir
):
    master = Warehouse(spark, odd_dir).full_master()
    manifest = report_packs.run_sql_pack(master, table, output_dir)
    loaded = master.where(
        master.campaign_id.isin(collect_column(table.read(), "campaign_id"))
    )
    version_dir = VersionedFolder(spark, output_dir).current()
    expected_manifest = []
    for report, control_col in report_packs.SQL_REPORTS.items():
        expected = report(loaded).collect()
        assert arrow_rows(pq.read_table(f"{version_dir}/{report.__name__}")) == expected
        expected_manifest.append(
            (
                report.__name__,
                len(expected),
                float(sum(r[control_col] for r in expected)),
            )
        )
    assert_same_rows(collect_rows(manifest), expected_manifest)


def test_analysis_pack_rerun_replaces_tables(spark, make, tmp_path, output_dir):
    master_folder = VersionedFolder(spark, str(tmp_path / "master"))
    for num_campaigns in (3, 1):
        publish_master(make.master(*[{}] * num_campaigns), master_folder)
        report_packs.run_analysis_pack(spark, master_folder.root, output_dir)
        assert (
            report_packs.read_report(spark, output_dir, "spend_vs_revenue").count()
            == num_campaigns
        )


def test_stable_path_holds_last_valid_master_and_every_run_is_logged(
    spark, make, output_dir
):
    manager = MasterRunManager(spark, output_dir)
    ads = make.ads({}, {"campaign_id": "B"})
    conversions = make.conversions()

    def run_job(campaign_id):
        campaigns = make.campaigns({"campaign_id": campaign_id})
        sources = {
            "campaigns": campaigns,
            "ad_performance": ads,
            "daily_conversions": conversions,
        }
        manager.run(campaign_id, sources, strict=True)

    def read_published_ids():
        parts = map(pd.read_csv, Path(output_dir, "campaign_master.csv").glob("*.csv"))
        return pd.concat(parts)["campaign_id"].tolist()

    run_job("A")
    with pytest.raises(ValidationError):
        run_job("never ran")
    assert read_published_ids() == ["A"]
    run_job("B")
    assert read_published_ids() == ["B"]
    run_log = (
        manager.history()
        .groupBy("run_no", "run_name", "published")
        .count()
        .orderBy("run_no")
    )
    assert collect_rows(run_log) == [
        (1, "A", True, 6),
        (2, "never ran", False, 6),
        (3, "B", True, 6),
    ]


def test_report_runs_by_name_on_standalone_master_csv(spark, make, tmp_path):
    path = str(tmp_path / "master.csv")
    master = make.master({"underperforming_flags": 3, "campaign_name": 'a,\n"b"'}, {})
    master.toArrow().to_pandas().to_csv(path, index=False)
    assert collect_rows(report_packs.run_report(spark, "flag_distribution", path)) == [
        (0, 1),
        (3, 1),
    ]
    with pytest.raises(ValueError, match="no report is called 'clean_ads'"):
        report_packs.run_report(spark, "clean_ads", path)
