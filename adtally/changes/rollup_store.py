"""Lifetime totals updated incrementally with each load, avoiding a full recompute."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import rollup
from adtally.operators.cleaning import clean_ads, clean_conversions
from adtally.sources import schemas
from adtally.sources.versioned import ChangeLogTable

_PARTIALS_SCHEMA = schemas.make_schema(
    campaign_id=schemas.STRING,
    day_block=schemas.INT,
    **dict.fromkeys(
        ("day_mask", *rollup.METRIC_COLUMNS, *rollup.MEAN_COMPONENT_COLUMNS),
        schemas.LONG,
    ),
)


class RollupStore:
    """Stored partial aggregates. Each load's data and name are committed atomically."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = ChangeLogTable(
            spark, root, _PARTIALS_SCHEMA, rollup.merge_partials
        )

    def applied_loads(self) -> list[str]:
        """Return the names of the applied loads, in order."""
        return self._table.labels()

    def apply(self, load_name: str, ads: DataFrame, conversions: DataFrame) -> bool:
        """Clean and merge a load of raw rows, or return False if its name was already applied."""
        if load_name in self.applied_loads():
            return False
        activity = rollup.union_activity(clean_ads(ads), clean_conversions(conversions))
        self._table.add(
            rollup.merge_partials(rollup.to_partial_aggregates(activity)), load_name
        )
        return True

    def read(self) -> DataFrame:
        """Return the equivalent of ``rollup.campaign_rollup`` over all applied loads."""
        return rollup.finalize_rollup(self._table.read())
