"""The eight cost and return KPIs, and their means across campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.formulas import scaled_integer
from adtally.functions.numeric import exact_ratio, round_float
from adtally.rules import KPI_DECIMAL_PLACES

# Preserve the order of operations in each formula: it affects how ties are rounded.
_KPI_FORMULAS = {
    "ctr": "try_divide({clicks}, {impressions})",
    "cvr": "try_divide({conversions}, {clicks})",
    "cpc": "try_divide({spend}, {clicks})",
    "cpa": "try_divide({spend}, {conversions})",
    "roas": "try_divide({revenue}, {spend})",
    "roi_pct": "try_divide({revenue} - {spend}, {spend}) * 100",
    "cpm": "try_divide({spend}, {impressions}) * 1000",
    "revenue_per_click": "try_divide({revenue}, {clicks})",
}


def _add_kpi_columns(
    df: DataFrame, names: tuple[str, ...], **operands: str
) -> DataFrame:
    return df.withColumns(
        {
            name: round_float(
                _KPI_FORMULAS[name].format(**operands), KPI_DECIMAL_PLACES[name]
            )
            for name in names or _KPI_FORMULAS
        }
    )


def with_kpis(totals: DataFrame, *names: str) -> DataFrame:
    """Add the named KPIs (all eight by default), computed from the ``total_`` columns."""
    return _add_kpi_columns(
        totals,
        names,
        impressions="total_impressions",
        clicks="total_clicks",
        spend="double(total_spend)",
        conversions="total_conversions",
        revenue="double(total_revenue)",
    )


def with_period_kpis(period_totals: DataFrame, *names: str) -> DataFrame:
    """Add the named KPIs (all eight by default) to activity aggregated by day, week or month."""
    return _add_kpi_columns(
        period_totals,
        names,
        impressions="impressions",
        clicks="clicks",
        spend="(spend_cents / 100)",
        conversions="conversions",
        revenue="(revenue_cents / 100)",
    )


def exact_mean(kpi: str, *, where: Column | None = None, times: int = 1) -> Column:
    """Aggregate a rounded KPI to its unweighted decimal mean, scaled by ``times``. Ignores nulls."""
    values = F.expr(scaled_integer(kpi, KPI_DECIMAL_PLACES[kpi]))
    if where is not None:
        values = F.when(where, values)
    return exact_ratio(
        F.sum(values) * times, F.count(values) * 10 ** KPI_DECIMAL_PLACES[kpi]
    )


def rounded_mean(kpi: str, places: int) -> Column:
    """Aggregate a rounded KPI to its mean. The sum is exact; division and rounding use doubles."""
    total = f"sum({scaled_integer(kpi, KPI_DECIMAL_PLACES[kpi])}) / 1e{KPI_DECIMAL_PLACES[kpi]}"
    return round_float(f"try_divide({total}, count({kpi}))", places)
