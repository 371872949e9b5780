"""Tests for agency export ingestion. Malformed lines are synthetic and deliberately corrupted."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from adtally.exports import parsing, queries
from adtally.exports.onboarding import onboard_exports
from adtally.exports.store import ExportStore
from adtally.exports.text_files import read_export_lines
from adtally.warehouse import Warehouse
from adtally.plans.publishing import read_quarantine
from tests.support.compare import assert_same_rows, collect_column, collect_rows
from tests.support.export_rules import validate_lines
from tests.support.frames import export_file

AD_HEADER = "campaign_id,date,impressions,clicks,spend_usd"


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_line_validation_matches_reference_parser(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    lines = collect_rows(Warehouse(spark, data_dir).table("export_lines"))
    rows_by_kind, rejected = validate_lines(lines)
    assert_same_rows(
        collect_rows(queries.export_line_rejects(spark, data_dir)), rejected
    )
    assert_same_rows(
        collect_rows(queries.campaign_file_ingest(spark, data_dir)),
        rows_by_kind["campaigns"],
    )

    ledger_df = queries.export_file_load(spark, data_dir, str(tmp_path))
    store = ExportStore(spark, str(tmp_path))
    assert_same_rows(collect_rows(store.quarantine()), rejected)
    for kind, rows in rows_by_kind.items():
        assert rows
        assert_same_rows(collect_rows(store.table(kind)), rows)
    line_counts = Counter(row[0] for row in lines)
    reject_counts = Counter(row[0] for row in rejected)
    loaded_counts = Counter(row[0] for rows in rows_by_kind.values() for row in rows)
    assert_same_rows(
        collect_rows(ledger_df.drop("source_kind", "loaded_usd", "campaigns")),
        [
            (
                f,
                n,
                n - reject_counts[f] - loaded_counts[f],
                reject_counts[f],
                loaded_counts[f],
            )
            for f, n in line_counts.items()
        ],
    )


def test_reject_reason_is_first_failed_check(make):
    expected_reasons = {
        "A,2025-01-01,1,1": "bad_shape",
        '"A"x,2025-01-01,1,1,1': "bad_shape",
        "A,2025-02-29,x,1,1": "bad_date",
        "A,0000-01-01,1,1,1": "bad_date",
        AD_HEADER: "bad_date",
        "A,2025-01-01,1,1,1\n": "bad_number",
        "A,2025-01-01,+1,1,1": "bad_number",
        "A,2025-01-01,1,1,1234567890": "bad_number",
    }
    rejected_df = parsing.rejected_lines(
        make.lines(*export_file("f", "ads", AD_HEADER, *expected_reasons))
    )
    assert dict(collect_rows(rejected_df, "line_text", "reason")) == expected_reasons


def test_all_short_quote_and_comma_combinations_match_reference_parser(make):
    prefixes = (
        "".join(chars) for length in range(8) for chars in product('",a', repeat=length)
    )
    header = "campaign_id,segment,audience_size,targeted_spend"
    lines_df = make.lines(
        *export_file("f", "segments", header, *(f"{prefix},1,2" for prefix in prefixes))
    )
    rows_by_kind, rejected = validate_lines(collect_rows(lines_df))
    assert_same_rows(
        collect_rows(parsing.typed_rows(lines_df, "segments")), rows_by_kind["segments"]
    )
    assert_same_rows(collect_rows(parsing.rejected_lines(lines_df)), rejected)


def test_parses_long_quoted_field_without_truncation(make):
    line = '"' + 'a,""' * 100_000 + '",2025-01-01,7.0,"NA",999999999.995\r'
    parsed_df = parsing.typed_rows(
        make.lines(*export_file("f", "ads", AD_HEADER, line)), "ads"
    )
    assert collect_rows(parsed_df) == [
        ("f", 2, 'a,"' * 100_000, date(2025, 1, 1), 7, None, 10**9)
    ]


def test_load_skips_already_loaded_files(spark, make, tmp_path):
    first_file = export_file(
        "one", "ads", AD_HEADER, "A,,,,1.005", "A,,,,-3", "B,,,,", "C,,,x,9", ""
    )
    store = ExportStore(spark, str(tmp_path))
    for lines in (
        first_file,
        first_file,
        first_file + export_file("two", "ads", AD_HEADER),
    ):
        store.load(make.lines(*lines))
    assert collect_rows(store.ledger().orderBy("file_name")) == [
        ("one", "ads", 6, 2, 1, 3, Decimal("-1.99"), 2),
        ("two", "ads", 1, 1, 0, 0, 0, 0),
    ]
    row_counts = [df.count() for df in (store.table("ads"), store.table("segments"))]
    assert row_counts == [3, 0]


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    texts = [AD_HEADER + "\r", "", *(f"A,,{number},," for number in range(300))]
    (tmp_path / "agency").mkdir()
    (tmp_path / "agency" / "may_ads.csv").write_text("\n".join(texts), newline="")
    (tmp_path / "leads.csv").write_text("name\n")
    lines_df = read_export_lines(spark, str(tmp_path))
    assert_same_rows(
        collect_rows(lines_df, "source_kind", "line_no", "line_text"),
        [
            ("", 1, "name"),
            *(("ads", line_no, text) for line_no, text in enumerate(texts, start=1)),
        ],
    )


def test_onboarding_combines_exports_and_sources_into_master_idempotently(
    spark, make, tmp_path
):
    sources = {
        "campaigns": make.campaigns({}, {"campaign_id": "both"}),
        "ad_performance": make.ads({}, {"campaign_id": "both"}),
        "daily_conversions": make.conversions({}),
    }
    campaign_lines = (
        f"{campaign_id},,Email,,,,,{budget}"
        for campaign_id, budget in [("A", 0), ("new", 9), ("both", 9)]
    )
    # The last ad line is deliberately malformed.
    lines_by_kind = {
        "campaigns": campaign_lines,
        "ads": ["A,,1000,50,100", "new,,100,5,10", "new,,100,5,10", "new,,100,5,$10"],
        "conversions": ["new,,1,80,80", "A,,0,-5,0"],
    }
    lines = [
        line
        for kind, rows in lines_by_kind.items()
        for line in export_file(
            f"{kind}.csv", kind, ",".join(parsing.SCHEMAS_BY_KIND[kind].names), *rows
        )
    ]
    for _ in range(2):
        published_df = onboard_exports(sources, make.lines(*lines), str(tmp_path))
        assert collect_rows(published_df.orderBy("campaign_id")) == [
            ("A", None, "Email", 300, 300, 100, 0, 1, 2, "Below Average"),
            ("new", "campaigns.csv", "Email", 20, 80, 20, 80, 4, 0, "Excellent"),
        ]
    assert (
        collect_column(read_quarantine(spark, f"{tmp_path}/master"), "campaign_id")
        == ["both"] * 2
    )
    assert ExportStore(spark, f"{tmp_path}/exports").quarantine().count() == 1
