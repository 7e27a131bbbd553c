"""Keys for grouping and joining."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_null(column: str) -> Column:
    """A string column as a key that joins match on null too; null sorts first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))
