"""Difference-in-differences estimate of the revenue impact of mid-flight budget changes.

A treated campaign's pre- and post-change periods are compared with the same calendar days for all
unchanged campaigns in its channel. The growth of this control group provides the counterfactual.
Controls are pooled per channel and day, which avoids pairwise joins between campaigns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.changes.history import start_of_day_states
from adtally.functions.numeric import or_zero, ratio, sum_where, sums, to_dollars
from adtally.operators.joins import join_null_safe
from adtally.sources.scratch import materialize

_MEASURES = ("spend", "revenue")

# Controls are hashed into this many folds; variation between folds estimates control group noise.
_NUM_FOLDS = 16


def _budget_changes(states: DataFrame) -> DataFrame:
    """Return each campaign's budget change dates, with the days to its nearest other change."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("date")
    days_since_previous = F.datediff("date", F.lag("date").over(campaign_window))
    days_until_next = F.datediff(F.lead("date").over(campaign_window), "date")
    return (
        start_of_day_states(states)
        .withColumns(
            {
                "new_budget": F.col("state.budget_usd"),
                "changed_on": F.date_sub("date", 1),
            }
        )
        .withColumn("old_budget", F.lag("new_budget").over(campaign_window))
        .withColumn("state_no", F.row_number().over(campaign_window))
        .filter("state_no > 1 AND new_budget IS DISTINCT FROM old_budget")
        .withColumn("quiet_days", F.least(days_since_previous, days_until_next))
        .select("campaign_id", "changed_on", "old_budget", "new_budget", "quiet_days")
    )


def _pre_post_aggregates(prefix: str) -> list[Column]:
    """Build spend and revenue sums for the periods before and after ``changed_on``.

    The change date itself is excluded because it spans both budgets.
    """
    offset = F.datediff("date", "changed_on")
    return [
        sum_where(in_period, f"{measure}_cents").alias(f"{prefix}{measure}_{period}")
        for measure in _MEASURES
        for period, in_period in (("before", offset < 0), ("after", offset > 0))
    ]


def _treatment_totals(
    changes: DataFrame, daily_totals: DataFrame, window_days: int
) -> DataFrame:
    """Sum the treated campaign's spend and revenue before and after each change."""
    window_dates = F.sequence(
        F.col("changed_on") - window_days, F.col("changed_on") + window_days
    )
    return (
        changes.select(
            "campaign_id", "changed_on", F.explode(window_dates).alias("date")
        )
        .join(daily_totals, ["campaign_id", "date"])
        .groupBy("campaign_id", "changed_on")
        .agg(*_pre_post_aggregates(""))
    )


def _control_group_totals(daily_totals: DataFrame, window_days: int) -> DataFrame:
    """Aggregate in-flight control campaigns per channel and candidate change date."""
    first_date = F.greatest("earliest_change", F.date_sub("date", window_days)).alias(
        "first"
    )
    last_date = F.least("latest_change", F.date_add("date", window_days)).alias("last")
    fold = F.pmod(F.xxhash64("campaign_id"), F.lit(_NUM_FOLDS)).alias("fold")
    fold_totals = (
        daily_totals.groupBy("channel", "date", first_date, last_date, fold)
        .agg(F.count("*").alias("control_days"), *sums("spend_cents", "revenue_cents"))
        .filter("first <= last")
        .withColumn("changed_on", F.explode(F.sequence("first", "last")))
        .groupBy("channel", "changed_on", "fold")
        .agg(*sums("control_days"), *_pre_post_aggregates("control_"))
    )
    fold_revenue = F.struct("fold", "control_revenue_before", "control_revenue_after")
    return fold_totals.groupBy("channel", "changed_on").agg(
        *sums(*fold_totals.columns[3:]), F.collect_list(fold_revenue).alias("folds")
    )


def budget_change_uplift(
    master: DataFrame, daily_totals: DataFrame, states: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate incremental spend and revenue in the ``window_days`` after each budget change.

    ``states`` is the output of ``history.build_campaign_states``. If a change cannot be measured,
    its estimates are null and ``unmeasured`` names the first failed requirement. ``control_errors``
    holds, per control fold, the dollar amount by which that fold's growth shifts the estimate.
    """
    changes = materialize(_budget_changes(states))
    flights = materialize(
        master.select(
            "campaign_id",
            "channel",
            F.lit(True).alias("published"),
            F.date_add("start_date", window_days).alias("earliest_change"),
            F.date_sub("end_date", window_days + 1).alias("latest_change"),
        )
    )
    eligible_flights = flights.filter("earliest_change <= latest_change")
    controls = eligible_flights.join(changes, "campaign_id", "left_anti")
    control_totals = _control_group_totals(
        daily_totals.join(controls, "campaign_id"), window_days
    )
    treatment_totals = _treatment_totals(changes, daily_totals, window_days)
    enriched_changes = changes.join(
        treatment_totals, ["campaign_id", "changed_on"], "left"
    )
    enriched_changes = enriched_changes.join(flights, "campaign_id", "left")
    requirements = {
        "not_in_master": "published",
        "not_funded": "old_budget > 0 AND new_budget > 0",
        "not_mid_flight": "changed_on BETWEEN earliest_change AND latest_change",
        "other_change_nearby": f"quiet_days IS NULL OR quiet_days > {window_days}",
        "no_activity": "spend_before IS NOT NULL",
        "no_controls": "control_spend_before > 0 AND control_revenue_before > 0",
    }
    failure_reasons = (
        F.when(F.expr(f"({rule}) IS NOT TRUE"), name)
        for name, rule in requirements.items()
    )

    def control_growth(measure: str) -> Column:
        return ratio(f"control_{measure}_after", f"control_{measure}_before")

    def estimate_uplift(measure: str) -> Column:
        uplift_cents = F.col(f"{measure}_after") - F.col(
            f"{measure}_before"
        ) * control_growth(measure)
        return F.when(F.isnull("unmeasured"), uplift_cents / 100).alias(
            f"extra_{measure}"
        )

    def control_error(fold: Column) -> Column:
        expected = fold["control_revenue_before"] * control_growth("revenue")
        residual = fold["control_revenue_after"] - expected
        error_usd = residual * ratio("revenue_before", "control_revenue_before") / 100
        return F.struct(fold["fold"].alias("fold"), error_usd.alias("error"))

    is_increase = or_zero("new_budget") > or_zero("old_budget")
    return (
        join_null_safe(
            enriched_changes, control_totals, ["channel", "changed_on"], "left"
        )
        .withColumn("unmeasured", F.coalesce(*failure_reasons))
        .withColumn("control_errors", F.transform("folds", control_error))
        .select(
            "campaign_id",
            "channel",
            "changed_on",
            "old_budget",
            "new_budget",
            F.when(is_increase, "raised").otherwise("cut").alias("direction"),
            or_zero("control_days").alias("control_days"),
            to_dollars("revenue_before").alias("revenue_before"),
            to_dollars("revenue_after").alias("revenue_after"),
            *map(estimate_uplift, _MEASURES),
            "unmeasured",
            "control_errors",
        )
    )


def budget_change_summary(uplift: DataFrame) -> DataFrame:
    """Aggregate the measured budget changes by channel and direction.

    Pooling averages out per-campaign noise, but control noise is correlated across changes on nearby
    dates. The standard error therefore sums each control fold's errors over all changes before
    squaring them.
    """

    def squared_fold_error(fold: int) -> str:
        error = f"get(filter(control_errors, e -> e.fold = {fold}), 0).error"
        return f"pow(coalesce(sum({error}), 0), 2)"

    control_variance = (
        F.expr(" + ".join(map(squared_fold_error, range(_NUM_FOLDS))))
        * _NUM_FOLDS
        / (_NUM_FOLDS - 1)
    )
    variance = F.variance("extra_revenue") * F.count("*") + control_variance
    return (
        uplift.filter("unmeasured IS NULL")
        .groupBy("channel", "direction")
        .agg(
            F.count("*").alias("changes"),
            *sums("extra_spend", "extra_revenue"),
            F.sqrt(variance).alias("extra_revenue_stderr"),
        )
        .withColumn("incremental_roas", ratio("extra_revenue", "extra_spend"))
    )
