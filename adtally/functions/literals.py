"""Literals for embedding model parameters in a query plan."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[float | str], element_type: str) -> Column:
    """Build an array literal. Unlike ``F.lit``, this needs no JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
