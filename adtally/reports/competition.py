"""Count overlapping campaigns in the same market without a pairwise self-join.

The number of flights overlapping a given flight is the number that started before its end, minus
the number that had ended by its start. Both come from per-market running totals ordered by date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numeric import sum_where, to_cents, to_dollars
from adtally.operators.joins import join_lookup_table
from adtally.sources.schemas import MARKET_KEYS

_FLIGHT_KEYS = [*MARKET_KEYS, "start_date", "end_date"]


def _market_calendars(flights_df: DataFrame) -> DataFrame:
    """Return one row per market, with running totals for each day a flight starts or ends.

    The arrays are sorted by day. Their size is bounded by the date range, regardless of campaign count.
    """
    events_df = flights_df.unpivot(
        [*MARKET_KEYS, "count", "cents"], ["start_date", "end_date"], "edge", "day"
    )
    is_start = F.col("edge") == "start_date"
    daily_aggs = {
        "started": sum_where(is_start, "count"),
        "started_cents": sum_where(is_start, "cents"),
        "ended": sum_where(~is_start, "count"),
        "ended_cents": sum_where(~is_start, "cents"),
    }
    running_window = Window.partitionBy(MARKET_KEYS).orderBy("day")
    fields = ["day", "in_flight", *daily_aggs]
    return (
        events_df.groupBy(*MARKET_KEYS, "day")
        .agg(*(agg_expr.alias(name) for name, agg_expr in daily_aggs.items()))
        .withColumns({name: F.sum(name).over(running_window) for name in daily_aggs})
        .withColumn("in_flight", F.col("started") - F.col("ended"))
        .groupBy(MARKET_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct(fields))).alias("calendar"))
        .select(*MARKET_KEYS, *(f"calendar.{name}" for name in fields))
    )


def _flight_overlaps(flights_df: DataFrame) -> DataFrame:
    """Compute overlap count, budget and peak concurrency per flight, including its own campaigns."""
    first_idx = F.col("first_step")
    last_idx = F.col("last_step")
    indexed_df = flights_df.join(
        _market_calendars(flights_df), MARKET_KEYS
    ).withColumns(
        {
            "first_step": F.array_position("day", F.col("start_date")).cast("int"),
            "last_step": F.array_position("day", F.col("end_date")).cast("int") - 1,
        }
    )
    return indexed_df.select(
        *_FLIGHT_KEYS,
        (F.element_at("started", last_idx) - F.element_at("ended", first_idx)).alias(
            "overlapping"
        ),
        (
            F.element_at("started_cents", last_idx)
            - F.element_at("ended_cents", first_idx)
        ).alias("cents"),
        F.array_max(F.slice("in_flight", first_idx, last_idx - first_idx + 1)).alias(
            "peak"
        ),
    )


def competing_campaigns(master: DataFrame) -> DataFrame:
    """Return the count, total budget and peak daily concurrency of each campaign's competitors.

    Overlaps are computed once per distinct market and date range. Scans ``master`` three times.
    """
    campaigns_df = master.dropna(subset=MARKET_KEYS).filter("duration_days > 0")
    budget_cents = to_cents("budget_usd")
    flights_df = campaigns_df.groupBy(_FLIGHT_KEYS).agg(
        F.count("*").alias("count"), F.sum(budget_cents).alias("cents")
    )
    return join_lookup_table(
        campaigns_df, _flight_overlaps(flights_df), _FLIGHT_KEYS, "inner"
    ).select(
        "campaign_id",
        *MARKET_KEYS,
        (F.col("overlapping") - 1).alias("rivals"),
        to_dollars(F.col("cents") - budget_cents).alias("rival_budget"),
        (F.col("peak") - 1).alias("peak_rivals"),
    )
