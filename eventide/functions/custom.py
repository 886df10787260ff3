"""Running caller-written SQL and caller-supplied per-partition functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from eventide.session import ship_package


def query_views(spark: SparkSession, sql: str, views: dict[str, DataFrame], scalar_functions: dict | None = None,
                aggregate_functions: dict | None = None, table_functions: dict | None = None,
                args: dict | None = None) -> DataFrame:
    """SQL over named DataFrames with the caller's own functions.

    Scalar and aggregate functions are pandas UDFs (Arrow batches); table
    functions are Python UDTF classes usable in ``LATERAL`` joins.  ``args``
    are named parameters bound by ``spark.sql``.
    """
    ship_package(spark)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, fn in {**(scalar_functions or {}), **(aggregate_functions or {})}.items():
        spark.udf.register(name, fn)
    for name, cls in (table_functions or {}).items():
        spark.udtf.register(name, cls)
    return spark.sql(sql, args=args or {})


PartitionFn = Callable[[int, pd.DataFrame, dict], pd.DataFrame]


def map_partitions(df: DataFrame, fn: PartitionFn, schema: str, setup: Callable[[int], dict] | None = None,
                   teardown: Callable[[int, dict], pd.DataFrame | None] | None = None) -> DataFrame:
    """Apply ``fn(partition_index, batch, state)`` to every Arrow batch of every partition.

    ``setup(partition_index)`` builds per-partition state once before the first
    batch; ``teardown(partition_index, state)`` runs after the last one and may
    return a final frame for the partition.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = TaskContext.get().partitionId()
        state = setup(index) if setup else {}
        for batch in batches:
            yield fn(index, batch, state)
        if teardown:
            last = teardown(index, state)
            if last is not None:
                yield last

    return df.mapInPandas(run, schema)
