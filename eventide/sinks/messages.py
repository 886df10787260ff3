"""Message-shaped outputs: topics, search-index bulk files and wide-column cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def to_messages(df: DataFrame, key_col: str, value_cols: Sequence[str], fmt: str = "json") -> DataFrame:
    """``(key, value)`` messages: the value is the row as JSON or CSV text."""
    row = F.struct(*[F.col(c) for c in value_cols])
    value = F.to_json(row) if fmt == "json" else F.to_csv(row)
    return df.select(F.col(key_col).cast("string").alias("key"), value.alias("value"))


def write_topic(messages: DataFrame, path: str | None = None, topic: str | None = None,
                bootstrap_servers: str | None = None, mode: str = "append") -> None:
    """Publish messages to a broker topic, or to Parquet files standing in for one when no broker is named."""
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    else:
        messages.write.mode(mode).parquet(path)


def replay_file(spark: SparkSession, lines_path: str, key: str | None = None) -> DataFrame:
    """Lines of a text file as messages with an optional fixed key, for replay into a topic."""
    return spark.read.text(lines_path).select(F.lit(key).cast("string").alias("key"), F.col("value"))


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_index_bulk(df: DataFrame, path: str, index: str, fields: Sequence[str]) -> None:
    """Search-index bulk-load files: an ``index`` action line then the document, per row, with no id.

    Null fields are left out of the document.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    doc = F.to_json(F.struct(*[F.col(f) for f in fields]))
    df.select(F.explode(F.array(action, doc)).alias("value")).write.mode("overwrite").text(path)


def read_index_bulk(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Documents of bulk-load files (action lines skipped) parsed with ``schema``."""
    lines = spark.read.text(path)
    docs = lines.where(~F.col("value").startswith('{"index"'))
    return docs.select(F.from_json("value", schema).alias("d")).select("d.*")


def rows_to_cells(df: DataFrame, key: str, family: str, columns: Sequence[str]) -> DataFrame:
    """Rows as text-valued wide-column cells ``(row_key, family, qualifier, value)``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(F.col(key).cast("string").alias("row_key"), cells.alias("c"))
            .select("row_key", F.lit(family).alias("family"), "c.qualifier", "c.value"))
