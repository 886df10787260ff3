"""Streaming change capture: mirrored tables and joins kept current under updates and deletes.

Every micro-batch is applied through ``foreachBatch`` with its batch id.  The
mirror keeps, per (table, key), the last change by ``seq`` including deletes
(tombstones), so a late or replayed older change never resurrects a deleted
row.

Versions are numbered by batch id and written whole; a batch whose version is
already committed is skipped, so a replay after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import cdc
from eventide.sources.changelog import all_changes
from eventide.streaming.upserts import KeyedTable, committed_versions

MIRROR_KEYS = ["table_name", "key"]


def mirror_changes(changes: DataFrame) -> DataFrame:
    """Changes of the mirrored tables as ``(table_name, key, op, row, seq)``."""
    return cdc.keyed(changes).select("table_name", "key", "op", F.col("after").alias("row"), "seq",
                                     F.col("before").alias("old"))


def live(mirror: DataFrame) -> DataFrame:
    return mirror.where(F.col("op") != "delete").select("table_name", "key", "row", "seq")


class Mirror:
    """Mirrored source tables with tombstones: one keyed table, one folder per source table."""

    def __init__(self, root: str):
        self.table = KeyedTable(root, MIRROR_KEYS, ["seq"], partition_by=["table_name"])

    def apply(self, changes: DataFrame, batch_id: int) -> bool:
        # Within a batch only the last change of a key matters; the old image is not stored.
        return self.table.merge(mirror_changes(changes).drop("old"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def mirror_batch(mirror: Mirror, messages: DataFrame, batch_id: int, side_root: str) -> None:
    """Apply one micro-batch: row changes to the mirror, DDL and unparseable messages to side folders."""
    from eventide.sources.changelog import canal_ddl, unparseable
    canal_ddl(messages).write.mode("overwrite").parquet(f"{side_root}/ddl/batch={batch_id}")
    unparseable(messages).write.mode("overwrite").parquet(f"{side_root}/rejects/batch={batch_id}")
    mirror.apply(all_changes(messages), batch_id)


def mirror_stream(messages: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the mirror current from a stream of change messages; DDL and rejects go beside it."""
    mirror = Mirror(root + "/tables")
    writer = (messages.writeStream.foreachBatch(lambda df, b: mirror_batch(mirror, df, b, root + "/side"))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class _Versioned:
    """Result folders numbered by batch id, with the newest committed one readable."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, version: int) -> str:
        return f"{self.root}/v_{version:012d}"

    def versions(self, spark: SparkSession) -> list[int]:
        return committed_versions(spark, self.root)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path(self.versions(spark)[-1]))

    def before(self, spark: SparkSession, version: int) -> DataFrame | None:
        older = [v for v in self.versions(spark) if v < version]
        return spark.read.parquet(self.path(older[-1])) if older else None


def _merge_mirror(mirror: Mirror, changes: DataFrame, version: int) -> DataFrame:
    """The mirror after this batch (the merge is skipped when already committed)."""
    spark = changes.sparkSession
    mirror.apply(changes, version - 1)
    return mirror.table.read(spark, below=version + 1)


def _orders_products(mirror: DataFrame) -> tuple[DataFrame, DataFrame]:
    live_rows = live(mirror)
    r = F.col("row")
    orders = live_rows.where(F.col("table_name") == "orders").select(
        r["order_id"].try_cast("bigint").alias("order_id"),
        F.timestamp_millis(r["order_time"].try_cast("bigint")).alias("order_time"),
        r["product_id"].alias("product_id"), r["quantity"].try_cast("int").alias("quantity"),
        r["purchaser"].alias("purchaser"))
    products = live_rows.where(F.col("table_name") == "products").select(
        F.col("key").alias("product_id"), r["product_name"].alias("product_name"),
        r["price"].try_cast("decimal(10,4)").alias("price"))
    return orders, products


class JoinedOrders:
    """Live orders left-joined to live products, updated after each batch of changes.

    A batch touches the orders it changes and the orders of the products it
    changes; only those rows of the joined table are recomputed.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.mirror = Mirror(self.root + "/mirror")
        self.result = _Versioned(self.root + "/result")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.result.read(spark)

    def apply(self, messages: DataFrame, batch_id: int) -> bool:
        from eventide.sources.changelog import debezium_changes
        spark = messages.sparkSession
        version = batch_id + 1
        done = self.result.versions(spark)
        if done and version <= done[-1]:
            return False
        changes = debezium_changes(messages, ["orders", "products"])
        mirror = _merge_mirror(self.mirror, changes, version)
        orders, products = _orders_products(mirror)
        keyed = cdc.keyed(changes)
        changed_orders = keyed.where(F.col("table_name") == "orders").select(
            F.col("key").try_cast("bigint").alias("order_id"))
        changed_products = keyed.where(F.col("table_name") == "products").select(F.col("key").alias("product_id"))
        touched = (changed_orders
                   .unionByName(orders.join(changed_products, "product_id", "left_semi").select("order_id"))
                   .distinct())
        fresh = (orders.join(touched, "order_id", "left_semi").join(products, "product_id", "left")
                 .select("order_id", "product_id", "quantity", "purchaser", "product_name", "price"))
        old = self.result.before(spark, version)
        if old is not None:
            fresh = old.join(touched, "order_id", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(self.result.path(version))
        return True


class HeldTemporalJoin:
    """Orders joined to the product version valid at their time, each order held until the
    product changes seen so far have passed its order time.

    The product watermark is the greatest product ``update_time`` seen.  A
    batch recomputes the orders it changes, the orders of the products it
    changes and the orders that became ready, and keeps every other row.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.mirror = Mirror(self.root + "/mirror")
        self.history = _Versioned(self.root + "/product_changes")
        self.result = _Versioned(self.root + "/result")

    def read(self, spark: SparkSession) -> DataFrame:
        return self.result.read(spark)

    def apply(self, messages: DataFrame, batch_id: int) -> bool:
        from eventide.sources.changelog import debezium_changes
        spark = messages.sparkSession
        version = batch_id + 1
        done = self.result.versions(spark)
        if done and version <= done[-1]:
            return False
        changes = debezium_changes(messages, ["orders", "products"])
        mirror = _merge_mirror(self.mirror, changes, version)
        # Product changes are kept whole (the versions need every change).
        prior = self.history.before(spark, version)
        if version not in self.history.versions(spark):
            new = changes.where(F.col("table_name") == "products")
            allp = new if prior is None else prior.unionByName(new)
            allp.dropDuplicates(["seq"]).write.mode("overwrite").parquet(self.history.path(version))
        product_changes = spark.read.parquet(self.history.path(version))
        wm_now = product_changes.agg(F.max(F.col("after")["update_time"].try_cast("bigint"))).collect()[0][0]
        wm_before = (prior.agg(F.max(F.col("after")["update_time"].try_cast("bigint"))).collect()[0][0]
                     if prior is not None else None)
        orders, _products = _orders_products(mirror)
        ready = orders.where(F.unix_millis("order_time") <= F.lit(wm_now if wm_now is not None else -1))
        keyed = cdc.keyed(changes)
        changed_orders = keyed.where(F.col("table_name") == "orders").select(
            F.col("key").try_cast("bigint").alias("order_id"))
        changed_products = keyed.where(F.col("table_name") == "products").select(F.col("key").alias("product_id"))
        newly_ready = ready.where(F.unix_millis("order_time") > F.lit(wm_before if wm_before is not None else -1))
        touched = (changed_orders
                   .unionByName(orders.join(changed_products, "product_id", "left_semi").select("order_id"))
                   .unionByName(newly_ready.select("order_id"))
                   .distinct())
        versions = cdc.separate_versions(product_changes)
        joined = cdc.as_of_join(ready.join(touched, "order_id", "left_semi")
                                .select("order_id", "order_time", "product_id", "quantity"),
                                "order_time", versions, "product_id", ["product_name", "price", "currency"])
        fresh = joined.select("order_id", "order_time", "product_id", "quantity", "product_name", "price",
                              "currency",
                              (F.col("price") * F.col("quantity")).cast("decimal(21,4)").alias("total_price"))
        old = self.result.before(spark, version)
        if old is not None:
            fresh = old.join(touched, "order_id", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(self.result.path(version))
        return True


def run_batches(messages: DataFrame, state, checkpoint: str, available_now: bool = True):
    """Drive any of the batch-applied states above from a stream of change messages."""
    writer = (messages.writeStream.foreachBatch(lambda df, b: state.apply(df, b))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
