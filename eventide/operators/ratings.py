"""Movie rating records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_FIELDS = ["movie", "rate", "timeStamp", "uid"]


def flatten_ratings(lines: DataFrame) -> DataFrame:
    """JSON rating lines as ``movie, rate, timeStamp, uid`` text columns (one parse per line)."""
    return lines.select(F.json_tuple("value", *RATING_FIELDS).alias(*RATING_FIELDS))
