"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from adtally.catalog import QUERIES
from adtally.exports.store import ExportStore
from adtally.operators.joins import join_lookup_table
from adtally.warehouse import Warehouse
from tests.support.frames import export_file


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the plan of every DataFrame written as Parquet, including intermediate results."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        plans.append(get_final_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


@pytest.fixture
def plan_of(spark, odd_dir, settings, as_on_a_cluster, written_plans):
    """Return a function that gets the plans of a query and its materialized intermediate steps."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: "\n".join(
        [get_final_plan(QUERIES[name](spark, odd_dir)), *written_plans]
    )


@pytest.fixture
def eager_skew_splits(settings, as_on_a_cluster):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )


def test_report_scans_each_fact_table_once_with_pushdown_and_column_pruning(plan_of):
    plan = plan_of("channel_ranking")
    (ads_scan,) = (
        line for line in plan.splitlines() if "ad_performance.parquet" in line
    )
    assert plan.count("daily_conversions.parquet") == 1
    assert "GreaterThan(impressions,0)" in ads_scan
    assert (
        "struct<campaign_id:string,impressions:bigint,clicks:bigint,spend_usd:"
        in ads_scan
    )
    assert "campaign_name" not in plan


def test_master_join_shuffles_once_per_side_without_forced_broadcast(plan_of):
    plan = plan_of("performance_tiers")
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "name", ["rolling_campaign_kpis", "spend_carryover", "spend_anomalies"]
)
def test_per_campaign_windows_share_one_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 2


def test_candidate_curves_are_aggregated_per_channel_before_any_sort_or_shuffle(
    plan_of,
):
    plan = plan_of("media_mix_model")
    downstream_plan, _ = plan.split("Generate explode")
    operators = re.findall(
        r"(?:Sort|Window|Exchange|\w+Join|\w+Aggregate)\b.*", downstream_plan
    )
    assert operators[-1].startswith("HashAggregate(keys=[channel#")


@pytest.mark.parametrize(
    "name",
    [
        "underperformer_actions",
        "roas_pivot",
        "competing_campaigns",
        "delivery_gaps",
        "spend_by_channel_as_of",
        "budget_change_uplift",
        "export_line_rejects",
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_of(name))


@pytest.mark.parametrize(
    "name", ["roas_quartiles", "revenue_concentration", "top_campaigns"]
)
def test_global_ordering_never_shuffles_campaigns_to_single_partition(plan_of, name):
    exchange_children = re.findall(r"- Exchange SinglePartition.*\n(.*)", plan_of(name))
    assert all("keys=[range_no" in child for child in exchange_children)


def test_top_n_per_market_applies_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_campaigns_per_market"))


def test_each_export_line_is_split_once(plan_of):
    assert plan_of("export_line_rejects").count("regexp_extract_all") == 1


def test_lookup_join_uses_skew_join_for_hot_key(spark, eager_skew_splits):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    assert "skew=true" in get_final_plan(
        join_lookup_table(df, df.groupBy("key").count(), "key")
    )


def test_incremental_load_uses_skew_join_for_large_file(
    spark, make, tmp_path, eager_skew_splits, written_plans
):
    store = ExportStore(spark, str(tmp_path))
    headerless_lines = make.lines(*export_file("old", "ads", "", "A,,1,1,1")[1:])
    store.load(headerless_lines, "ads")
    skewed_lines = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "string(if(id % 2 = 0, 0, id % 199)) AS file_name",
        "id + 1 AS line_no",
        "'ads' AS source_kind",
        "string(id) AS line_text",
    )
    store.load(skewed_lines.union(headerless_lines), "ads")
    assert "skew=true" in "".join(written_plans)
    assert store.quarantine().filter("file_name = 'old'").count() == 1


@pytest.mark.parametrize(
    "name",
    "delivery_gaps budget_pacing payback_dates out_of_flight_spend activity_month_trend "
    "cohort_roas_curve weekly_flag_streaks money_reconciliation spend_elasticity media_mix_model "
    "budget_change_uplift channel_revenue_forecast pause_rule_backtest".split(),
)
def test_each_fact_table_is_read_once_across_all_jobs_of_a_query(
    spark, odd_dir, monkeypatch, name
):
    fact_tables = ("ad_performance", "daily_conversions")
    original_read = Warehouse.table
    accumulators = {table: spark.sparkContext.accumulator(0) for table in fact_tables}

    def read_with_row_count(warehouse, table):
        def count_rows(batches):
            for batch in batches:
                accumulators[table].add(batch.num_rows)
                yield batch

        df = original_read(warehouse, table)
        return df.mapInArrow(count_rows, df.schema) if table in fact_tables else df

    expected_counts = {
        table: Warehouse(spark, odd_dir).table(table).count() for table in fact_tables
    }
    monkeypatch.setattr(Warehouse, "table", read_with_row_count)
    QUERIES[name](spark, odd_dir).collect()
    assert {table: acc.value for table, acc in accumulators.items()} == expected_counts
