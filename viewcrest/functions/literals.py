"""Array literals that are cheap to build."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str = "string") -> Column:
    """Build a constant array column, avoiding the per-element JVM calls that `lit` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
