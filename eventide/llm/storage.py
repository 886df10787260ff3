"""Intermediate tables in the shared folder, which cut lineage and outlive executors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below ``spark.checkpoint.dir`` and read again."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Places of a filter; with many more hashes than that it lets everything pass.
FILTER_BITS = 26


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of bounded size that marks every 64-bit hash in the only column of ``hashes``."""
    place = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS)
    words = (hashes.select(place.alias("place")).selectExpr("place >> 6 AS word", "shiftleft(1L, cast(place & 63 AS int)) AS bit")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def passes(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been marked; true for all that were."""
    place = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
