"""Compare sketch estimates with exact results, on inputs large enough to force approximation."""

from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from adtally.operators.cleaning import clean_ads
from adtally.sketches import estimates, queries
from adtally.warehouse import Warehouse
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def large_feed(spark):
    """Return skewed synthetic ads: ids with a third, 1% and 0.89% of rows, plus single-row ids."""
    return spark.range(0, 300_000, numPartitions=6).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'A' WHEN id < 4500 THEN 'B' WHEN id >= 295995 THEN 'C'
           ELSE string(id) END AS campaign_id""",
        "date_add(DATE '2025-01-25', int(id % 10)) AS date",
        "1000 + id % 7919 AS impressions",
        "id % 401 AS clicks",
        "CAST(1 + id % 997 AS DECIMAL(12, 2)) AS spend_usd",
    )


def check_quantiles(campaigns, ads):
    actual = estimates.approx_ad_rate_quantiles(campaigns, ads).collect()
    rates_df = ads.join(campaigns, "campaign_id").selectExpr(
        "coalesce(channel, 'none') AS channel",
        "ctr",
        "1000D * spend_usd / impressions AS cpm",
    )
    by_channel = dict(list(rates_df.toArrow().to_pandas().groupby("channel")))
    assert len(actual) == len(by_channel) * 2 * len(estimates.PERCENTILES)
    for row in actual:
        values = np.sort(
            by_channel["none" if row.channel is None else row.channel][row.metric]
        )
        rank, size = row.percentile_no / 100, len(values)
        positions = [floor((rank - 0.001) * size), ceil((rank + 0.001) * size + 1)]
        lower_bound, upper_bound = values[np.clip(positions, 1, size) - 1]
        assert row.ad_rows == size
        assert lower_bound - 1e-9 <= row.estimate <= upper_bound + 1e-9


def check_reach(actual, ads):
    ads_pdf = ads.select("campaign_id", "date").dropna().toArrow().to_pandas()
    days = pd.to_datetime(ads_pdf["date"]).dt
    expected = {("all", None): (len(ads_pdf), ads_pdf["campaign_id"].nunique())}
    for grain, frequency in {"day": "D", "week": "W", "month": "M"}.items():
        for start, ids in ads_pdf["campaign_id"].groupby(
            days.to_period(frequency).dt.start_time
        ):
            expected[grain, start.date()] = len(ids), ids.nunique()
    assert len(actual) == len(expected)
    for row in actual:
        ad_rows, distinct_count = expected[row.grain, row.period_start]
        assert row.ad_rows == ad_rows
        assert abs(row.active_campaigns - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_quantile_rank_error_is_within_tolerance(make, large_feed):
    campaigns = make.campaigns({}, {"campaign_id": "B", "channel": None})
    check_quantiles(campaigns, clean_ads(large_feed))


def test_quantiles_on_edge_case_data(spark, odd_dir):
    warehouse = Warehouse(spark, odd_dir)
    check_quantiles(warehouse.unambiguous_campaigns(), warehouse.clean_ads())


def test_distinct_count_is_within_five_percent_with_bounded_sketch_size(large_feed):
    sketches_df = estimates.daily_campaign_sketches(large_feed)
    assert max(len(row.campaigns) for row in sketches_df.collect()) < 17_000
    check_reach(estimates.approx_active_campaigns(sketches_df).collect(), large_feed)


def test_distinct_count_on_edge_case_data(spark, odd_dir):
    actual = queries.approx_active_campaigns(spark, odd_dir).collect()
    check_reach(actual, Warehouse(spark, odd_dir).clean_ads())


def test_heavy_hitters_exclude_ids_just_below_threshold(large_feed):
    heavy_hitters = {
        row.campaign_id: row
        for row in estimates.approx_heavy_campaigns(large_feed).collect()
    }
    assert heavy_hitters.keys() == {"A", "B"}
    assert heavy_hitters["A"].estimated_rows == pytest.approx(100_000, abs=300)
    assert heavy_hitters["B"].estimated_rows == pytest.approx(3000, abs=300)
    assert heavy_hitters["B"].total_rows == 300_000


def test_heavy_hitters_exclude_null_ids_but_count_empty_strings(make):
    ads = make.ads({}, {"campaign_id": ""}, {"campaign_id": None})
    assert_same_rows(
        collect_rows(estimates.approx_heavy_campaigns(ads)), [("A", 1, 2), ("", 1, 2)]
    )
