"""Writing catalog tables and exports.

Every writer runs on the executors (``DataFrameWriter``); nothing is collected
to the driver.  Locations are arguments; callers pick them below the shared
folder (see ``eventide.session.scratch_path``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def create_table(df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create an external Parquet catalog table at ``path`` from ``df``."""
    w = df.write.format("parquet").option("path", path).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)


def append(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table, matching columns by position of the table's schema."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=False)


def overwrite_partition(df: DataFrame, name: str, spec: dict[str, object]) -> None:
    """Replace one static partition of a table with ``df``, leaving the others untouched."""
    spark = df.sparkSession
    view = f"_eventide_src_{abs(hash((name, tuple(spec.items())))) % 10**9}"
    cols = [c for c in spark.table(name).columns if c not in spec]
    df.select(*cols).createOrReplaceTempView(view)
    part = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in spec.items())
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({part}) SELECT {', '.join(cols)} FROM {view}")
    spark.catalog.dropTempView(view)


def overwrite_partitions_present(df: DataFrame, name: str) -> None:
    """Dynamic partition overwrite: replace only the partitions that ``df`` has rows for."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return str(v)


def flatten_text(df: DataFrame) -> DataFrame:
    """Tabs, carriage returns and line feeds inside text columns become single spaces."""
    cols = [F.regexp_replace(F.col(f.name), r"[\t\r\n]", " ").alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, null_token: str = "NULL",
               encoding: str = "UTF-8", mode: str = "overwrite") -> None:
    """Delimited text export in parallel, one file per task, with a null token.

    Fields holding the separator or a quote are quoted, quotes doubled.
    """
    (flatten_text(df).write.mode(mode)
     .option("sep", sep).option("header", header).option("nullValue", null_token)
     .option("encoding", encoding).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_exported_csv(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",",
                      encoding: str = "UTF-8") -> DataFrame:
    """Read an export back as text, keeping null tokens as they were written."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("sep", sep).option("header", True).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("nullValue", "\u0000never\u0000")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def store_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "overwrite") -> None:
    """Store a table as Parquet files partitioned by the given columns."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


def read_partition(spark: SparkSession, path: str, spec: dict[str, object], columns: Sequence[str]) -> DataFrame:
    """Scan one partition of a partitioned table with a few columns; only that partition's files are read."""
    df = spark.read.parquet(path)
    for k, v in spec.items():
        df = df.where(F.col(k) == F.lit(v))
    return df.select(*columns)


def partition_profile(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """Data files, bytes, latest modification and rows per stored partition.

    File facts come from the scan's ``_metadata`` column, aggregated first per
    file and then per partition, all on the executors.
    """
    df = spark.read.parquet(path)
    per_file = (df.select(partition_col, F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("size"),
                          F.col("_metadata.file_modification_time").alias("mtime"))
                .groupBy(partition_col, "f")
                .agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"), F.max("mtime").alias("mtime")))
    return (per_file.groupBy(partition_col)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("size").cast("bigint").alias("bytes"),
                 F.max("mtime").alias("modified_at"), F.sum("rows").cast("bigint").alias("rows")))


def missing_partitions(present: DataFrame, column: str, first, last) -> DataFrame:
    """Expected daily partitions from ``first`` to ``last`` with no rows; ready when this is empty."""
    spark = present.sparkSession
    expected = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias(column))
    return expected.join(present.select(column).distinct(), column, "left_anti")


def partitions_ready(missing: DataFrame) -> bool:
    """True when no expected partition is missing (the result of ``missing_partitions`` is empty)."""
    return missing.isEmpty()


def route_messages(checked: DataFrame, messages: DataFrame, audit_path: str, outbox_path: str,
                   mode: str = "append") -> None:
    """Blocked messages to the audit table, kept ones to the outbox, from ``suppress_messages`` output."""
    flagged = messages.join(checked.select("message_id", "blocked", "blocking_status"), "message_id")
    flagged.where("blocked").write.mode(mode).parquet(audit_path)
    flagged.where("NOT blocked").drop("blocked", "blocking_status").write.mode(mode).parquet(outbox_path)


def append_snapshot(snapshot: DataFrame, path: str) -> None:
    """Append a list snapshot to the history, partitioned by group and list version."""
    snapshot.write.mode("append").partitionBy("group_id", "group_list_id").parquet(path)


def write_keyed(df: DataFrame, name: str, path: str, key: str, buckets: int = 64) -> None:
    """Store a result table bucketed and sorted by its key, so later joins on the key skip the shuffle."""
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
