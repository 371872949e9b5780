"""Bottom-up forecast of daily revenue per channel.

Channel revenue changes mostly because campaigns start and end, and those dates are known in
advance. Each campaign's revenue level is estimated from its recent history, falling back to its
budget, then projected over its scheduled days and adjusted for weekday, flight phase and ad fatigue.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.dates import DAYS_PER_WEEK
from adtally.functions.numeric import clamp, or_zero, ratio, sum_where, sums, to_dollars
from adtally.operators.joins import join_null_safe
from adtally.sources.scratch import materialize

# Half-life of the weights for factors shared across campaigns. Not a cutoff: all history is used.
LOOKBACK_DAYS = 28

# Conversions lag the ads: revenue takes this many days to ramp up, and as many to ramp down.
_LAG_DAYS = 2

# Half-life of the recency weights used to estimate a campaign's level.
_HALF_LIFE_DAYS = 10

# Strength of each estimate's prior, in campaign-days of data.
_LEVEL_PRIOR_DAYS = 0.5
_PHASE_PRIOR_DAYS = 1
_FACTOR_PRIOR_DAYS = 30
_FATIGUE_PRIOR_DAYS = 300


def _planned_days(campaigns: DataFrame, first_date: date, last_date: date) -> DataFrame:
    """Return one row per campaign and expected revenue day from ``first_date`` to ``last_date``.

    A flight without valid dates is treated as open-ended, with a null daily budget.
    """
    has_flight = F.col("duration_days") > 0
    end_date = F.when(has_flight | F.isnull("start_date"), F.col("end_date"))
    range_start = F.greatest("start_date", F.lit(first_date))
    range_end = F.least(F.date_add(end_date, _LAG_DAYS - 1), F.lit(last_date))
    age = F.datediff("date", "start_date")
    days_since_end = F.datediff("date", end_date)
    # Negative during ramp-up, 0 mid-flight and positive during ramp-down.
    phase = (
        F.when(days_since_end >= 0, days_since_end + 1)
        .when(age < _LAG_DAYS, age - _LAG_DAYS)
        .otherwise(0)
    )
    # Runs from -0.5 to 0.5 over the flight; null except on mid-flight days.
    progress = F.when(
        has_flight & (phase == 0), ratio(age + 0.5, "duration_days") - 0.5
    )
    return (
        campaigns.filter(range_start <= range_end)
        .withColumn("date", F.explode(F.sequence(range_start, range_end)))
        .select(
            "campaign_id",
            "date",
            "channel",
            "campaign_type",
            F.when(has_flight, ratio("budget_usd", "duration_days")).alias(
                "daily_budget"
            ),
            phase.alias("phase"),
            progress.alias("progress"),
            F.weekday("date").alias("weekday"),
        )
    )


def _weighted(col_name: str) -> Column:
    return F.col(col_name) * F.col("weight")


def _budgeted_sums(days: DataFrame, *keys: str) -> DataFrame:
    """Sum weighted revenue, budget and day count over budgeted past days, keeping every group."""
    is_budgeted_past_day = F.col("is_past") & F.isnotnull("daily_budget")
    return days.groupBy(*keys).agg(
        sum_where(is_budgeted_past_day, _weighted("revenue")).alias("revenue"),
        sum_where(is_budgeted_past_day, _weighted("daily_budget")).alias("budget"),
        sum_where(is_budgeted_past_day, "weight").alias("evidence"),
    )


def _shrunk_yield(window: WindowSpec, prior: Column, prior_days: float) -> Column:
    """Return a group's revenue per budgeted dollar, shrunk towards ``prior`` when data is sparse."""
    observed_yield = or_zero(
        ratio(F.sum("revenue").over(window), F.sum("budget").over(window))
    )
    weighted_days = F.sum("evidence").over(window)
    return (observed_yield * weighted_days + prior * prior_days) / (
        weighted_days + prior_days
    )


def _estimate_yield_and_fatigue(days: DataFrame) -> tuple[float, float]:
    """Estimate overall revenue per budgeted dollar and the change in log revenue over a flight.

    The change is estimated within each campaign, so it is not confounded by the campaign mix.
    """
    progress = F.col("progress")
    daily_yield = or_zero(ratio("revenue", "daily_budget"))
    scaled_sxx = F.regr_sxx(daily_yield, progress) * F.regr_avgy(daily_yield, progress)
    campaign_stats = (
        days.filter("is_past AND daily_budget IS NOT NULL")
        .groupBy("campaign_id")
        .agg(
            *(
                F.sum(_weighted(name)).alias(name)
                for name in ("revenue", "daily_budget")
            ),
            (F.regr_sxy(daily_yield, progress) * F.avg("weight")).alias("trend"),
            (scaled_sxx * F.avg("weight")).alias("spread"),
            (F.count(progress) * F.avg("weight")).alias("evidence"),
            F.avg("weight").alias("weight"),
        )
    )
    # Effective sample size: the number of equally weighted days that would give the same precision.
    effective_days = ratio(F.sum("evidence") ** 2, F.sum(_weighted("evidence")))
    shrinkage_factor = ratio(effective_days, effective_days + _FATIGUE_PRIOR_DAYS)
    overall_yield, fatigue = campaign_stats.agg(
        ratio(F.sum("revenue"), F.sum("daily_budget")),
        clamp(
            or_zero(ratio(F.sum("trend"), F.sum("spread")) * shrinkage_factor),
            -1.0,
            1.0,
        ),
    ).first()
    return overall_yield or 1.0, fatigue


def _with_factors(days: DataFrame) -> DataFrame:
    """Add the ``shape`` multiplier (about 1 on a typical day) and budget-based ``prior`` level."""
    overall_yield, fatigue = map(F.lit, _estimate_yield_and_fatigue(days))

    def estimate_factor(key: str, prior_days: float = _FACTOR_PRIOR_DAYS) -> Column:
        return (
            _shrunk_yield(Window.partitionBy(key), overall_yield, prior_days)
            / overall_yield
        )

    day_factor = estimate_factor("weekday") * estimate_factor(
        "phase", _PHASE_PRIOR_DAYS
    )
    day_factors = _budgeted_sums(days, "phase", "weekday").select(
        "phase", "weekday", day_factor.alias("rhythm")
    )
    yields = _budgeted_sums(days, "channel", "campaign_type").select(
        "channel",
        "campaign_type",
        (
            overall_yield
            * estimate_factor("channel")
            * estimate_factor("campaign_type")
        ).alias("yield"),
    )
    # Safe to broadcast: at most five phases by seven weekdays.
    with_day_factors = days.join(F.broadcast(day_factors), ["phase", "weekday"])
    return join_null_safe(
        with_day_factors, yields, ["channel", "campaign_type"]
    ).withColumns(
        {
            "shape": F.col("rhythm") * F.exp(fatigue * or_zero("progress")),
            "prior": or_zero(F.col("daily_budget") * F.col("yield")),
        }
    )


def _campaign_forecasts(
    campaigns: DataFrame,
    daily_totals: DataFrame,
    start: date,
    last_date: date,
    factor_half_life_days: float,
) -> DataFrame:
    (first_date,) = daily_totals.agg(F.least(F.min("date"), F.lit(start))).first()
    is_past = F.col("date") < start
    age = F.datediff(F.lit(start), "date")
    history = daily_totals.filter(is_past).select(
        "campaign_id", "date", (F.col("revenue_cents") / 100).alias("revenue")
    )
    days = materialize(
        _planned_days(campaigns, first_date, last_date)
        .join(history, ["campaign_id", "date"], "left")
        .withColumns(
            {"is_past": is_past, "weight": F.pow(0.5, age / factor_half_life_days)}
        )
    )
    recency_weight = F.when(is_past, F.pow(0.5, age / _HALF_LIFE_DAYS))

    def decayed_sum(col_name: str) -> Column:
        return or_zero(
            F.sum(recency_weight * F.col(col_name)).over(
                Window.partitionBy("campaign_id")
            )
        )

    level = (decayed_sum("revenue") + F.col("prior") * _LEVEL_PRIOR_DAYS) / (
        decayed_sum("shape") + _LEVEL_PRIOR_DAYS
    )
    forecast = (level * F.col("shape")).alias("forecast")
    return _with_factors(days).select("channel", "date", forecast).filter(~is_past)


def channel_revenue_forecast(
    master: DataFrame,
    daily_totals: DataFrame,
    start: date,
    horizon_days: int = 14,
    factor_half_life_days: float = LOOKBACK_DAYS,
) -> DataFrame:
    """Forecast daily revenue per channel from ``start``, training on all earlier days.

    Each row also includes actual revenue and a seasonal naive baseline: revenue on the same weekday
    in the week before ``start``. Scans its inputs several times.
    """
    campaigns = master.filter("channel IS NOT NULL")
    baseline_start = start - timedelta(DAYS_PER_WEEK)
    last_date = start + timedelta(horizon_days - 1)
    dates = F.explode(F.sequence(F.lit(baseline_start), F.lit(last_date)))
    date_spine = campaigns.select("channel").distinct().withColumn("date", dates)
    actuals = (
        daily_totals.filter(F.col("date").between(baseline_start, last_date))
        .join(campaigns, "campaign_id")
        .select("channel", "date", "revenue_cents")
    )
    forecasts = _campaign_forecasts(
        campaigns, daily_totals, start, last_date, factor_half_life_days
    )
    weekday_window = Window.partitionBy("channel", F.weekday("date")).orderBy("date")
    return (
        date_spine.unionByName(actuals, allowMissingColumns=True)
        .unionByName(forecasts, allowMissingColumns=True)
        .groupBy("channel", "date")
        .agg(*sums("revenue_cents", "forecast"))
        .fillna(0)
        .select(
            "channel",
            "date",
            to_dollars("revenue_cents").alias("actual_revenue"),
            to_dollars(F.first("revenue_cents").over(weekday_window)).alias(
                "baseline_revenue"
            ),
            F.round("forecast", 2).alias("forecast_revenue"),
        )
        .filter(F.col("date") >= start)
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float | None]:
    """Return the total absolute error of the forecast and of the baseline, in dollars."""

    def sum_abs_error(prefix: str) -> Column:
        abs_error = F.abs(F.col(f"{prefix}_revenue") - F.col("actual_revenue"))
        return F.sum(abs_error).cast("double").alias(f"{prefix}_error")

    return (
        forecast.agg(sum_abs_error("forecast"), sum_abs_error("baseline"))
        .first()
        .asDict()
    )
