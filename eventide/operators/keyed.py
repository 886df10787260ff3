"""Per-key ordered scans that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task.  Here each key's rows are cut into time buckets: the scan runs per
(key, bucket), and what earlier buckets contribute (a running sum, maximum,
count, or the last few rows) is computed on the small per-bucket summary table
and joined back.  Bucket width trades task size against summary size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def with_bucket(df: DataFrame, seconds_col: str | Column, width_s: int = DAY_SECONDS,
                scale: int = 1) -> DataFrame:
    """Add ``_bucket``: the ``width_s``-second bucket of an epoch column (``scale`` units per second)."""
    c = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return df.withColumn("_bucket", F.floor(c / F.lit(width_s * scale)))


def carry_before(df: DataFrame, keys: Sequence[str], aggs: dict[str, tuple[Column, str]]) -> DataFrame:
    """Join to each row the combination of all rows of its key in earlier buckets.

    ``aggs`` maps an output name to (per-bucket partial expression, combiner),
    the combiner being ``sum``, ``max`` or ``min``.  Needs ``_bucket``.
    """
    partial = df.groupBy(*keys, "_bucket").agg(*[e.alias(f"_p_{n}") for n, (e, _) in aggs.items()])
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    combiners = {"sum": F.sum, "max": F.max, "min": F.min}
    carried = partial.select(
        *keys, "_bucket",
        *[combiners[c](f"_p_{n}").over(earlier).alias(n) for n, (_, c) in aggs.items()])
    return df.join(carried, [*keys, "_bucket"], "left")


def in_bucket(keys: Sequence[str], order: Sequence[str | Column]) -> Window:
    return Window.partitionBy(*keys, "_bucket").orderBy(*order)


def with_tail_of_earlier(df: DataFrame, keys: Sequence[str], order: Sequence[str], rows: int) -> DataFrame:
    """Union each bucket with the last ``rows`` rows of the key before it, flagged ``_halo``.

    The halo rows let ``lag`` and short ``rowsBetween`` frames see across the
    bucket boundary while the scan stays per (key, bucket).
    """
    w_desc = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    tails = (df.withColumn("_r", F.row_number().over(w_desc)).where(F.col("_r") <= rows).drop("_r")
             .select(*keys, "_bucket", F.struct(*[c for c in df.columns if c not in (*keys, "_bucket")]).alias("_row")))
    # Each non-empty bucket receives the tails of the previous `rows` non-empty buckets;
    # only the last `rows` of those rows can matter.
    buckets = df.select(*keys, "_bucket").distinct()
    prev = Window.partitionBy(*keys).orderBy("_bucket")
    links = buckets.select(*keys, "_bucket",
                           *[F.lag("_bucket", i).over(prev).alias(f"_prev{i}") for i in range(1, rows + 1)])
    pairs = links.select(*keys, F.col("_bucket").alias("_to"),
                         F.explode(F.array(*[F.col(f"_prev{i}") for i in range(1, rows + 1)])).alias("_bucket")) \
        .where(F.col("_bucket").isNotNull())
    halo = (pairs.join(tails, [*keys, "_bucket"])
            .select(*keys, F.col("_to").alias("_bucket"), "_row"))
    rest = [c for c in df.columns if c not in (*keys, "_bucket")]
    halo_rows = halo.select(*keys, "_bucket", *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .withColumn("_halo", F.lit(True))
    return df.withColumn("_halo", F.lit(False)).unionByName(halo_rows)
