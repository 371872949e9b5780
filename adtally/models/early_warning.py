"""Predict the probability that a campaign underperforms from its first-week metrics."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.dates import DAYS_PER_WEEK
from adtally.functions.numeric import or_zero, ratio, sums
from adtally.operators.classification import is_underperformer
from adtally.operators.rollup import METRIC_COLUMNS
from adtally.sources.scratch import materialize

# A small ridge penalty keeps the coefficients finite when the training set is separable.
_L2_PENALTY = 0.002


def _first_week_metrics(master: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Return the label and first seven days' metric totals for each campaign with a start date."""
    campaigns = master.filter("start_date IS NOT NULL").select(
        "campaign_id", "start_date", is_underperformer().alias("underperformed")
    )
    metrics = (
        daily_totals.join(campaigns, "campaign_id")
        .filter(F.datediff("date", "start_date").between(0, DAYS_PER_WEEK - 1))
        .groupBy("campaign_id")
        .agg(*sums(*METRIC_COLUMNS))
    )
    return campaigns.join(metrics, "campaign_id", "left").fillna(
        0, subset=METRIC_COLUMNS
    )


def _feature_columns() -> list[Column]:
    """Return the model features: log CTR, log CVR, log ROAS and a zero-spend indicator.

    Each ratio uses additive smoothing towards a typical value, so a low-volume first week counts as
    weak evidence rather than producing an extreme rate.
    """

    def log_ratio(
        numerator_col: str, denominator_col: str, smoothing: tuple[float, float]
    ) -> Column:
        numerator, denominator = (
            F.greatest(name, F.lit(0)) for name in (numerator_col, denominator_col)
        )
        return F.log((numerator + smoothing[0]) / (denominator + smoothing[1]))

    return [
        log_ratio("clicks", "impressions", (2, 100)),
        log_ratio("conversions", "clicks", (0.5, 20)),
        log_ratio("revenue_cents", "spend_cents", (5000, 2500)),
        (F.col("spend_cents") == 0).cast("double"),
    ]


def _fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to the Laplace-smoothed base rate unless the training set contains both classes.
    """
    num_examples, num_positives = training.agg(
        F.count("*"), F.count_if("underperformed")
    ).first()
    if not 0 < num_positives < num_examples:
        return F.lit((num_positives + 1) / (num_examples + 2))
    features = _feature_columns()
    examples = training.select(
        array_to_vector(F.array(features)).alias("features"),
        F.col("underperformed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_L2_PENALTY, tol=1e-5).fit(examples)
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def underperformer_early_warning(
    master: DataFrame, daily_totals: DataFrame, cutoff: date
) -> DataFrame:
    """Train on campaigns that start before ``cutoff`` and predict ``risk`` for the rest."""
    first_week = materialize(_first_week_metrics(master, daily_totals))
    is_training = F.col("start_date") < cutoff
    return first_week.filter(~is_training).select(
        "campaign_id",
        or_zero(ratio("revenue_cents", "spend_cents")).alias("first_week_roas"),
        "underperformed",
        _fit_risk_model(first_week.filter(is_training)).alias("risk"),
    )


def evaluate_risk_scores(scored: DataFrame) -> dict[str, float | None]:
    """Return the ROC AUC, Brier score, mean predicted risk and observed underperformance rate."""
    labelled = scored.withColumn("label", F.col("underperformed").cast("double"))
    metrics = labelled.agg(
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("underperformed_share"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = 0 < (metrics.underperformed_share or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        "auc": evaluator.evaluate(labelled) if has_both_classes else None,
        **metrics.asDict(),
    }
