"""Tests for CSV I/O, scratch storage and versioned output. Malformed files are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from adtally.sources import filesystem, schemas
from adtally.sources.csv_files import SourceError, read_csv, read_written_csv, write_csv
from adtally.sources.filesystem import exists
from adtally.sources.scratch import materialize, create_scratch_folder, scratch_scope
from adtally.sources.versioned import (
    ConcurrentWriteError,
    ChangeLogTable,
    MonthPartitionedTable,
    SnapshotTable,
    VersionedFolder,
)
from tests.support.compare import assert_same_rows, collect_column, collect_rows

AD_HEADER = "campaign_id,date,impressions,clicks,spend_usd\n"


def read_ads(spark, tmp_path, text, **options):
    (tmp_path / "ads.csv").write_text(text, encoding="utf-8", newline="")
    return collect_rows(read_csv(spark, str(tmp_path), schemas.ADS, **options))


@pytest.mark.parametrize("reader", [read_csv, read_written_csv])
def test_csv_round_trip_preserves_arbitrary_strings(spark, make, tmp_path, reader):
    texts = [
        None,
        "",
        " ",
        " a ",
        "NA",
        '"',
        '""',
        "\\",
        'a\\"',
        "a,b",
        "\n",
        "a\r\nb",
        "\r",
        "#",
    ]
    texts += ["\U0001f3af", "\0", "x" * 50_000]
    source_df = make.campaigns(
        *({"campaign_id": text, "region": text} for text in texts)
    )
    write_csv(source_df, str(tmp_path / "out"))
    loaded_df = reader(spark, str(tmp_path / "out"), schemas.CAMPAIGNS)
    assert_same_rows(collect_rows(loaded_df), collect_rows(source_df))


@pytest.mark.parametrize("note", ["x", '"two\r\nlines"'])
def test_resolves_columns_by_name_and_parses_pandas_number_formats(
    spark, tmp_path, note
):
    header = "\ufeffspend_usd,note,clicks,impressions,date,campaign_id\r\n"
    rows = read_ads(spark, tmp_path, f"{header}7.110000001,{note},7.0,NA,,A\r\n")
    assert rows == [("A", None, None, 7, Decimal("7.11"))]


def test_splits_large_file_into_partitions_and_preserves_multiline_values(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "4000"})
    (tmp_path / "plain.csv").write_text(AD_HEADER + '"a,""b",,1,1,1\n' * 2000)
    (tmp_path / "100% broken.csv").write_text(AD_HEADER + '"c\nd",,1,1,1\n' * 2000)
    ads = read_csv(spark, str(tmp_path), schemas.ADS)
    grouped = ads.selectExpr("campaign_id", "spark_partition_id() AS task").groupBy(
        "campaign_id"
    )
    actual = collect_rows(grouped.agg(F.count("*"), F.count_distinct("task") > 5))
    assert_same_rows(actual, [('a,"b', 2000, True), ("c\nd", 2000, False)])


def test_reads_master_csv_written_by_pandas(spark, make, tmp_path):
    master = make.master(
        {"flag_low_ctr": True, "cpa": None}, {"total_clicks": None, "ctr": 1e-4}
    )
    master.toArrow().to_pandas().to_csv(tmp_path / "master.csv", index=False)
    assert collect_rows(read_csv(spark, str(tmp_path), schemas.MASTER)) == collect_rows(
        master
    )


def test_supports_custom_date_format(spark, tmp_path):
    rows = read_ads(
        spark, tmp_path, AD_HEADER + "A,31.01.2025,1,1,1", date_format="dd.MM.yyyy"
    )
    assert rows == [("A", date(2025, 1, 31), 1, 1, 1)]


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("A,nope,1,1,1", "unreadable date: nope"),
        ("A,2025-02-30,1,1,1", "unreadable date"),
        *(
            (f"A,{day},1,1,1", "unreadable date")
            for day in ("45678", "250304", "2025", "2025-03")
        ),
        ("A,2025-03-04 garbage,1,1,1", "unreadable date"),
        ("A,2025-01-01,1,7.5,1", "unreadable clicks: 7.5"),
        ("A,2025-01-01,1,1,1,1", "MALFORMED"),
    ],
)
def test_malformed_record_fails_the_read(spark, tmp_path, settings, line, complaint):
    settings({"spark.sql.ansi.enabled": "false"})
    with pytest.raises(Exception, match=complaint):
        read_ads(spark, tmp_path, AD_HEADER + line)


def test_missing_file_or_column_fails_fast(spark, tmp_path):
    with pytest.raises(SourceError, match="no readable CSV"):
        read_csv(spark, str(tmp_path / "absent.csv"), schemas.ADS)
    with pytest.raises(SourceError, match="lacks the column.* clicks, spend_usd"):
        read_ads(spark, tmp_path, "campaign_id,date,impressions\n")


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "more.csv").write_text(
        "campaign_id,date,clicks,impressions,spend_usd\nA,,1,2,3\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_ads(spark, tmp_path, AD_HEADER + "A,,1,2,3\n")


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert sorted(collect_column(materialized_df, "id")) == [0, 1, 2]
    assert all(
        root.removeprefix("file:") in path for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_dir = create_scratch_folder(spark, "kept")
    with pytest.raises(LookupError), scratch_scope():
        scoped_dir = create_scratch_folder(spark, "freed")
        raise LookupError
    assert (exists(spark, unscoped_dir), exists(spark, scoped_dir)) == (True, False)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), schemas.make_schema(id=schemas.LONG))
    assert collect_rows(table.read()) == []
    table.replace(spark.range(1), "first")
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('disk on fire'), id) id")
        )
    assert collect_rows(table.read()) == [(0,)]
    table.replace(table.read().selectExpr("id + 5 AS id"), "second-try")
    assert collect_rows(table.read()) == [(5,)]
    assert table.labels() == ["first", "second-try"]


def test_concurrent_write_conflict_aborts_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), folder.new_version(
        "a"
    ), folder.new_version("b"):
        pass
    assert folder.labels() == ["b"]


def test_rejects_path_traversal_in_version_label(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ValueError, match="label"), folder.new_version("../elsewhere"):
        pass


def test_month_partitioned_table_overwrites_only_affected_partitions(
    spark, make, tmp_path
):
    table = MonthPartitionedTable(spark, str(tmp_path), schemas.ADS)
    table.replace_months(make.ads({}, {"date": "2025-02-01"}, {"date": None}))
    table.replace_months(make.ads({"date": "2025-02-09"}))
    assert set(collect_column(table.read(), "date")) == {
        date(2025, 1, 1),
        date(2025, 2, 9),
        None,
    }
    assert collect_column(table.read({202501}), "date") == [date(2025, 1, 1)]
    assert [path.name for path in Path(table.current()).glob("month=*")] == [
        "month=202502"
    ]
    table.append(make.ads({"date": "2025-02-09"}))
    assert collect_column(table.read({202502}), "date") == [date(2025, 2, 9)] * 2


def test_change_log_compacts_periodically_and_expiry_keeps_side_outputs(
    spark, tmp_path
):
    def sum_ids(changes):
        return changes.agg(F.sum("id").alias("id"))

    table = ChangeLogTable(
        spark,
        str(tmp_path),
        schemas.make_schema(id=schemas.LONG),
        sum_ids,
        max_changes=3,
    )
    for number in range(1, 6):
        table.add(spark.range(number, number + 1), notes=spark.range(1))
    assert table.obsolete(keep=3) == [] and len(table.obsolete(keep=2)) == 3
    table.expire(keep=2)
    assert collect_rows(table.read()) == [(15,)]
    assert (len(table.parts("rows")), len(table.parts("notes"))) == (2, 5)


def test_expiry_keeps_referenced_versions_and_those_from_other_runs(
    spark, make, tmp_path, monkeypatch
):
    table = MonthPartitionedTable(spark, str(tmp_path), schemas.ADS)
    with monkeypatch.context() as another_run:
        another_run.setattr(filesystem, "_own_folders", set())
        table.replace_months(make.ads({}))
    for day in ("2025-01-02", "2025-02-01", "2025-02-02"):
        table.replace_months(make.ads({"date": day}))
    table.expire(keep=1)
    assert [exists(spark, path) for path in table.versions()] == [
        True,
        True,
        False,
        True,
    ]
    assert table.obsolete(keep=1) == table.versions()[:1]
    assert set(collect_column(table.read(), "date")) == {
        date(2025, 1, 2),
        date(2025, 2, 2),
    }
