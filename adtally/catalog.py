"""Registry of built-in queries by name. Each takes a SparkSession and a warehouse directory."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from adtally.audits import queries as audits
from adtally.changes import queries as changes
from adtally.exports import queries as exports
from adtally.models import queries as models
from adtally.operators import queries as operators
from adtally.plans import queries as plans
from adtally.reports import queries as reports
from adtally.sketches import queries as sketches
from adtally.timeline import queries as timeline

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        operators,
        plans,
        reports,
        audits,
        timeline,
        exports,
        changes,
        sketches,
        models,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
