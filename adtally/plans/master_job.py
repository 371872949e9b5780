"""The master job: extract, clean, roll up, derive KPIs, classify, validate and publish."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.numeric import or_zero, sum_where
from adtally.operators import cleaning, master, rollup
from adtally.operators.classification import is_underperformer
from adtally.operators.profiling import TableShape, compute_shape
from adtally.operators.validation import ValidationError
from adtally.plans.publishing import publish_master
from adtally.session import run_concurrently
from adtally.sources.csv_files import read_sources
from adtally.sources.scratch import materialize
from adtally.sources.versioned import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MasterRunResult:
    """Summary of the inputs and outputs of a successful run.

    Attributes:
        shapes: Row and column counts of each raw source, each cleaned source and the ``master``.
        underperformers: The number of published campaigns with two or more flags.
        checks: The validation report.
    """

    shapes: dict[str, TableShape]
    underperformers: int
    checks: DataFrame


def _extract_campaigns(source: DataFrame) -> tuple[DataFrame, dict[str, TableShape]]:
    raw_campaigns = materialize(source)
    funded_campaigns = cleaning.clean_campaigns(raw_campaigns)
    row_count, funded_count = raw_campaigns.agg(
        F.count("*"), F.count_if(cleaning.is_funded())
    ).first()
    return funded_campaigns, {
        "campaigns": TableShape(row_count, len(source.columns)),
        "clean_campaigns": TableShape(funded_count, len(funded_campaigns.columns)),
    }


def _extract_totals(
    ads: DataFrame, conversions: DataFrame
) -> tuple[DataFrame, dict[str, TableShape]]:
    """Aggregate both feeds and count their rows in a single pass.

    Invalid ad rows are aggregated separately instead of being filtered out, so they are still
    counted and any parse errors in them still surface.
    """
    tagged_ads = ads.withColumns(
        {"ctr": cleaning.daily_ctr(), "dropped": cleaning.ad_drop_reason()}
    )
    activity = rollup.ad_activity(tagged_ads, "dropped").unionByName(
        rollup.conversion_activity(cleaning.clean_conversions(conversions)),
        allowMissingColumns=True,
    )
    partials = materialize(
        rollup.merge_partials(rollup.to_partial_aggregates(activity), "dropped")
    )
    is_valid = F.isnull("dropped")
    ad_count, clean_ad_count, conversion_count = partials.agg(
        or_zero(F.sum("ad_rows")),
        sum_where(is_valid, "ad_rows"),
        or_zero(F.sum("conversion_rows")),
    ).first()
    return rollup.finalize_rollup(partials.filter(is_valid)), {
        "ad_performance": TableShape(ad_count, len(ads.columns)),
        "clean_ads": TableShape(clean_ad_count, len(cleaning.clean_ads(ads).columns)),
        "daily_conversions": TableShape(conversion_count, len(conversions.columns)),
        "clean_conversions": TableShape(conversion_count, len(conversions.columns)),
    }


def build_and_publish(
    sources: Mapping[str, DataFrame], output: VersionedFolder, *, strict: bool = False
) -> MasterRunResult:
    """Run the job on DataFrames keyed as in ``schemas.SOURCES``, reading each of them once.

    Audience segments are optional and only counted. By default, campaigns that would fail a check
    are quarantined instead of being published in the master. With ``strict`` they raise
    ``ValidationError``, and the previous master is left unchanged.
    """
    segment_sources = [name for name in sources if name == "audience_segments"]
    extract_tasks = [
        lambda: _extract_totals(
            sources["ad_performance"], sources["daily_conversions"]
        ),
        lambda: _extract_campaigns(sources["campaigns"]),
        lambda: {name: compute_shape(sources[name]) for name in segment_sources},
    ]
    results = run_concurrently(output.spark, lambda task: task(), extract_tasks)
    (totals, feed_shapes), (campaigns, campaign_shapes), segment_shapes = results
    shapes = campaign_shapes | segment_shapes | feed_shapes
    for name, shape in shapes.items():
        log.info("%s: %d rows, %d columns", name, *shape)

    checked_df = materialize(master.with_quarantine_reason(campaigns, totals))
    if strict:
        master_df = master.classify_campaigns(checked_df.drop("reason"))
        quarantine_df = None
    else:
        master_df = master.classify_campaigns(master.get_valid_rows(checked_df))
        quarantine_df = master.get_quarantined_rows(checked_df)
    checks = publish_master(master_df, output, quarantine_df)

    row_count, underperformer_count = master_df.agg(
        F.count("*"), F.count_if(is_underperformer())
    ).first()
    shapes["master"] = TableShape(row_count, len(master_df.columns))
    log.info(
        "master: %d rows, %d columns, %d underperformers",
        *shapes["master"],
        underperformer_count
    )
    return MasterRunResult(shapes, underperformer_count, checks)


def run_master_job(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    strict: bool = False,
    **options
) -> MasterRunResult:
    """Build the master from the four CSV sources in ``source_dir`` and publish it to ``output_dir``.

    A missing file, missing column or malformed value fails the run before any output is
    modified. See ``build_and_publish`` for ``strict``, and ``read_sources`` for the ``options``.
    """
    sources = read_sources(spark, source_dir, **options)
    return build_and_publish(sources, VersionedFolder(spark, output_dir), strict=strict)


def strict_run_report(
    spark: SparkSession, source_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run the job in strict mode and return its six checks, pass or fail, with ``rows_written``."""
    try:
        result = run_master_job(spark, source_dir, output_dir, strict=True, **options)
        checks, rows_written = result.checks, result.shapes["master"].rows
    except ValidationError as exc:
        log.warning("the master was not replaced; %s", exc)
        checks, rows_written = exc.report, 0
    return checks.withColumn("rows_written", F.lit(rows_written).cast("bigint"))
