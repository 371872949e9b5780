"""Detect label variants that split a channel, type, region or segment across report groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.text import normalize_label


def label_variants(campaigns: DataFrame, segments: DataFrame) -> DataFrame:
    """Map each raw label to its most frequent variant, ignoring case and whitespace.

    Ties are broken by choosing the first spelling in code point order.
    """
    campaign_labels = campaigns.unpivot(
        [], ["channel", "campaign_type", "region"], "dimension", "label"
    )
    segment_labels = segments.unpivot([], ["segment"], "dimension", "label")
    variant_window = Window.partitionBy("dimension", normalize_label("label"))
    canonical_label = F.min(F.struct(-F.col("row_count"), "label")).over(
        variant_window
    )["label"]
    return (
        campaign_labels.unionByName(segment_labels)
        .filter("label IS NOT NULL")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "usual_label": canonical_label,
                "spellings": F.count("*").over(variant_window).cast("int"),
            }
        )
    )
