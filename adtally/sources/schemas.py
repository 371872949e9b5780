"""Explicit schemas, which avoid the extra input scan needed for schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
AMOUNT = DecimalType(12, 2)
TOTAL = DecimalType(22, 2)
RATE = DoubleType()
BOOLEAN = BooleanType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas in order."""
    return StructType([field for schema in schemas for field in schema])


CAMPAIGNS = make_schema(
    campaign_id=STRING,
    campaign_name=STRING,
    channel=STRING,
    campaign_type=STRING,
    region=STRING,
    start_date=DATE,
    end_date=DATE,
    budget_usd=AMOUNT,
)
ADS = make_schema(
    campaign_id=STRING, date=DATE, impressions=LONG, clicks=LONG, spend_usd=AMOUNT
)
CONVERSIONS = make_schema(
    campaign_id=STRING,
    date=DATE,
    conversions=LONG,
    revenue_usd=AMOUNT,
    avg_order_value=AMOUNT,
)
SEGMENTS = make_schema(
    campaign_id=STRING, segment=STRING, audience_size=LONG, targeted_spend=AMOUNT
)

# All campaign columns except the campaign_id key.
CAMPAIGN_ATTRIBUTES = tuple(CAMPAIGNS.names[1:])

# A market is a (region, channel) pair.
MARKET_KEYS = ["region", "channel"]

# The four CSV sources of the master job.
SOURCES = {
    "campaigns": CAMPAIGNS,
    "ad_performance": ADS,
    "daily_conversions": CONVERSIONS,
    "audience_segments": SEGMENTS,
}

AD_FEED = concat_schemas(ADS, make_schema(received_at=TIMESTAMP))
CONVERSION_FEED = concat_schemas(CONVERSIONS, make_schema(received_at=TIMESTAMP))
CAMPAIGN_EDITS = concat_schemas(
    make_schema(edit_id=LONG, edited_at=TIMESTAMP, is_deleted=BOOLEAN), CAMPAIGNS
)
AD_RESTATEMENTS = concat_schemas(
    make_schema(restatement_id=LONG, restated_at=TIMESTAMP), ADS
)
EXPORT_LINES = make_schema(
    file_name=STRING, line_no=LONG, source_kind=STRING, line_text=STRING
)

# The Parquet tables in a warehouse directory.
TABLES = {
    "campaigns": CAMPAIGNS,
    "ad_performance": AD_FEED,
    "daily_conversions": CONVERSION_FEED,
    "audience_segments": SEGMENTS,
    "campaign_edits": CAMPAIGN_EDITS,
    "ad_restatements": AD_RESTATEMENTS,
    "export_lines": EXPORT_LINES,
}

# The published master table: one row per campaign with its totals, KPIs and classification.
MASTER = concat_schemas(
    CAMPAIGNS,
    make_schema(
        duration_days=INT,
        total_impressions=LONG,
        total_clicks=LONG,
        total_spend=TOTAL,
        avg_daily_ctr=RATE,
        active_days=INT,
        total_conversions=LONG,
        total_revenue=TOTAL,
        avg_order_value=RATE,
        ctr=RATE,
        cvr=RATE,
        cpc=RATE,
        cpa=RATE,
        roas=RATE,
        roi_pct=RATE,
        cpm=RATE,
        revenue_per_click=RATE,
        flag_low_ctr=BOOLEAN,
        flag_low_cvr=BOOLEAN,
        flag_low_roas=BOOLEAN,
        underperforming_flags=INT,
        performance_tier=STRING,
    ),
)

# Column types of the SQL reporting table, where they differ from the master schema.
_REPORTING_TYPES = {
    "campaign_id": VarcharType(20),
    "campaign_name": VarcharType(100),
    "channel": VarcharType(30),
    "campaign_type": VarcharType(30),
    "region": VarcharType(20),
    "total_spend": DecimalType(12, 2),
    "avg_daily_ctr": DecimalType(8, 4),
    "total_conversions": IntegerType(),
    "total_revenue": DecimalType(12, 2),
    "avg_order_value": DecimalType(10, 2),
    "ctr": DecimalType(8, 4),
    "cvr": DecimalType(8, 4),
    "cpc": DecimalType(10, 2),
    "cpa": DecimalType(10, 2),
    "roas": DecimalType(8, 2),
    "roi_pct": DecimalType(8, 1),
    "cpm": DecimalType(10, 2),
    "revenue_per_click": DecimalType(10, 2),
    "performance_tier": VarcharType(20),
}
REPORTING_TABLE = make_schema(
    **{field.name: _REPORTING_TYPES.get(field.name, field.dataType) for field in MASTER}
)
