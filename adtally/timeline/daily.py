"""Daily time series per campaign. Every analysis takes the output of ``rollup.daily_totals``."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.dates import calendar_day_window
from adtally.functions.numeric import or_zero, ratio, to_dollars
from adtally.operators.kpis import with_period_kpis

# Minimum effective spend, in dollars, for ROAS to be meaningful.
MIN_EFFECTIVE_SPEND = 0.001

# Carryover is summed in blocks of days spanning this many half-lives. The scale factor within a
# block still fits in a double, while contributions older than two blocks underflow.
_HALF_LIVES_PER_BLOCK = 600

# The columns that ``campaign_series`` collects into arrays.
SERIES_COLUMNS = ("date", "spend_cents", "revenue_cents")


def campaign_daily_kpis(daily_totals: DataFrame) -> DataFrame:
    """Compute delivery, conversion and financial KPIs per campaign and day, without gap filling."""
    return with_period_kpis(daily_totals, "ctr", "cvr", "roas").select(
        "campaign_id",
        "date",
        "impressions",
        "clicks",
        to_dollars("spend_cents").alias("spend"),
        "conversions",
        to_dollars("revenue_cents").alias("revenue"),
        "ctr",
        "cvr",
        "roas",
    )


def rolling_campaign_kpis(
    daily_totals: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute spend, revenue and ROAS over trailing calendar-day windows, including the current day."""
    day_window = calendar_day_window("campaign_id")

    def trailing_sum(metric: str, days: int) -> Column:
        # Spark recomputes a sliding frame for every row, but updates two growing frames incrementally.
        running_total = F.sum(metric).over(
            day_window.rangeBetween(Window.unboundedPreceding, 0)
        )
        prior_total = F.sum(metric).over(
            day_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return (running_total - or_zero(prior_total)).alias(f"{metric}_{days}")

    rolling_sums = [
        trailing_sum(name, days)
        for days in window_days
        for name in ("spend_cents", "revenue_cents")
    ]
    columns = []
    for days in window_days:
        spend_col = f"spend_cents_{days}"
        revenue_col = f"revenue_cents_{days}"
        columns += [
            to_dollars(spend_col).alias(f"spend_{days}d"),
            to_dollars(revenue_col).alias(f"revenue_{days}d"),
            ratio(revenue_col, spend_col).alias(f"roas_{days}d"),
        ]
    rolling_cents = daily_totals.select("campaign_id", "date", *rolling_sums)
    return rolling_cents.select("campaign_id", "date", *columns)


def spend_anomalies(
    daily_totals: DataFrame,
    lookback_days: int = 14,
    min_history: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Find days with spend above ``factor`` times, or below ``1 / factor`` of, the trailing median."""
    lookback_window = calendar_day_window("campaign_id").rangeBetween(
        -lookback_days, -1
    )
    history_days = F.size("history")
    spend = F.col("spend_cents")
    lower_idx = F.shiftright(history_days - 1, 1)
    upper_idx = F.shiftright(history_days, 1)
    median = (F.get("history", lower_idx) + F.get("history", upper_idx)) / 2
    direction = F.when(spend > median * factor, "spike").when(
        spend * factor < median, "drop"
    )
    return (
        daily_totals.filter(spend > 0)
        .withColumn(
            "history", F.sort_array(F.collect_list(spend).over(lookback_window))
        )
        .select(
            "campaign_id",
            "date",
            to_dollars(spend).alias("spend"),
            (median / 100).alias("usual_spend"),
            history_days.alias("history_days"),
            direction.alias("direction"),
        )
        .filter((F.col("history_days") >= min_history) & F.isnotnull("direction"))
    )


def campaign_series(daily_totals: DataFrame) -> DataFrame:
    """Return one row per campaign, with each of ``SERIES_COLUMNS`` as an array sorted by date.

    Each array has at most one element per calendar day, however many rows the campaign reports.
    """
    # Repartition first: a campaign's days span partitions, so partial aggregation would only add a sort.
    return (
        daily_totals.repartition("campaign_id")
        .groupBy("campaign_id")
        .agg(F.sort_array(F.collect_list(F.struct(*SERIES_COLUMNS))).alias("days"))
        .select("campaign_id", *(f"days.{name}" for name in SERIES_COLUMNS))
    )


def with_effective_spend(series: DataFrame) -> DataFrame:
    """Add daily effective spend (geometric adstock, in dollars) to the output of ``campaign_series``.

    A campaign may have one row per ``retention`` value. Rows are computed independently, so extra
    values need no additional sort or shuffle. Discounting spend back to the first day of a block
    turns the daily recurrence into a cumulative sum.
    """

    @F.arrow_udf("array<double>")
    def compute_adstock(
        dates: pa.Array, spend_cents: pa.Array, retentions: pa.Array
    ) -> pa.Array:
        lengths = dates.value_lengths().to_numpy()
        rates = retentions.to_numpy()
        block_days = np.floor(-_HALF_LIVES_PER_BLOCK / np.log2(rates)).astype(np.int64)
        retention = rates.repeat(lengths)
        block_decay = (rates**block_days).repeat(lengths)
        block, day_in_block = np.divmod(
            dates.flatten().cast(pa.int32()).to_numpy(), block_days.repeat(lengths)
        )
        decay = retention**day_in_block
        running_sum = spend_cents.flatten().to_numpy() / 100 / decay
        carryover = np.zeros_like(running_sum)
        offsets = np.append(0, lengths.cumsum())
        # Vectorized across the batch: each iteration advances every unfinished series by one element.
        idx, end = offsets[:-1], offsets[1:]
        while (has_next := idx + 1 < end).any():
            idx, end = idx[has_next] + 1, end[has_next]
            is_same_block = block[idx] == block[idx - 1]
            inner_idx = idx[is_same_block]
            start_idx = idx[~is_same_block]
            running_sum[inner_idx] += running_sum[inner_idx - 1]
            carryover[inner_idx] = carryover[inner_idx - 1]
            residual = (
                carryover[start_idx - 1] + running_sum[start_idx - 1]
            ) * block_decay[start_idx]
            carryover[start_idx] = residual * block_decay[start_idx] ** (
                block[start_idx] - block[start_idx - 1] - 1
            )
        return pa.ListArray.from_arrays(
            offsets, (carryover + running_sum) * decay * (1 - retention)
        )

    return series.withColumn(
        "effective_spend", compute_adstock("date", "spend_cents", "retention")
    )


def spend_carryover(daily_totals: DataFrame, retention: float = 0.5) -> DataFrame:
    """Compute daily ROAS against effective spend, using geometric adstock with no maximum lag.

    ``retention`` is the fraction of not-yet-effective spend that carries over to the next day.
    """
    if not 0 < retention < 1:
        raise ValueError("retention must lie strictly between 0 and 1")
    effective_spend = F.col("effective_spend")
    roas = F.when(
        effective_spend >= MIN_EFFECTIVE_SPEND,
        F.col("revenue_cents") / 100 / effective_spend,
    )
    series = campaign_series(daily_totals).withColumn(
        "retention", F.lit(float(retention))
    )
    exploded_days = F.inline(F.arrays_zip(*SERIES_COLUMNS, effective_spend))
    daily_df = with_effective_spend(series).select("campaign_id", exploded_days)
    return daily_df.select(
        "campaign_id",
        "date",
        to_dollars("spend_cents").alias("spend"),
        to_dollars("revenue_cents").alias("revenue"),
        effective_spend,
        roas.alias("carryover_roas"),
    )
