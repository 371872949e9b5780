"""Tests for the command-line interface, using synthetic input files."""

from adtally.catalog import QUERIES
from adtally.cli import main
from adtally.plans.report_packs import read_report
from adtally.streaming.totals import WeeklyChannelTotalsJob
from tests.support.compare import collect_column, collect_rows
from tests.support.csv_sources import CAMPAIGN_WITHOUT_ADS, write_sources
from tests.support.frames import write_table


def test_end_to_end_builds_both_report_packs_and_runs_ad_hoc_sql(
    spark, tmp_path, capsys
):
    master_dir, sql_dir, analysis_dir = (
        str(tmp_path / name) for name in ("master", "sql", "analysis")
    )
    assert main(["master", write_sources(tmp_path / "in"), master_dir, "--strict"]) == 0
    assert main(["sql-reports", master_dir, sql_dir, "--table", "nightly_master"]) == 0
    assert main(["analysis", master_dir, analysis_dir]) == 0
    assert spark.table("nightly_master").count() == 2
    assert collect_column(
        read_report(spark, sql_dir, "kpi_summary"), "overall_roas"
    ) == [2.67]
    summary_df = read_report(spark, analysis_dir, "executive_summary")
    assert collect_rows(summary_df) == [("Email", "Display", "Upsell", 1, 100)]
    assert main(["sql", master_dir, "SELECT max(roas) FROM campaign_master"]) == 0
    assert "|4.0 " in capsys.readouterr().out


def test_failed_check_is_logged_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    source_dir = write_sources(tmp_path / "in", campaigns=[CAMPAIGN_WITHOUT_ADS])
    assert main(["master", source_dir, str(tmp_path / "master"), "--strict"]) == 1
    assert "No negative spend" in caplog.text
    assert (caplog.text.count("FAIL: "), caplog.text.count("PASS: ")) == (2, 4)


def test_reports_accept_master_csv_written_by_pandas(spark, make, tmp_path, capsys):
    master_path = str(tmp_path / "master.csv")
    output_dir = str(tmp_path / "out")
    make.master({}, {"channel": "Radio"}).toArrow().to_pandas().to_csv(
        master_path, index=False
    )
    assert main(["reports", master_path, output_dir, "--table", "foreign_master"]) == 0
    assert read_report(spark, f"{output_dir}/sql", "channel_ranking").count() == 2
    assert read_report(spark, f"{output_dir}/analysis", "kpi_dashboard").count() == 8
    assert main(["report", master_path, "channel_ranking"]) == 0
    assert "Radio" in capsys.readouterr().out


def test_query_command_writes_parquet_output(spark, odd_dir, tmp_path):
    assert (
        main(["query", odd_dir, "duplicate_keys", "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "campaign_id",
        "copies",
    ]


def test_stream_command_processes_available_files(spark, tmp_path):
    write_table(
        tmp_path / "ad_performance.parquet" / "1.parquet", "ad_performance", [{}]
    )
    write_table(tmp_path / "campaigns.parquet", "campaigns", [{}])
    assert main(["stream", str(tmp_path), str(tmp_path / "out"), "channel-weeks"]) == 0
    weekly_totals_df = WeeklyChannelTotalsJob(spark, str(tmp_path / "out")).read()
    assert collect_rows(weekly_totals_df, "channel", "spend") == [("Email", 200)]


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
