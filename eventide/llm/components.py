"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` of every node with a link, named by its smallest reachable node.

    ``links`` has two columns of node ids in either order; nulls and loops are
    ignored.  Each round points the larger neighbours of every node, then the
    node itself, at the smallest one, so long chains halve and every component
    ends as a star.  Rounds go on until nothing changes.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b")
    links = stored(links.distinct(), "links")
    before = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a")
        links = moved.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
        links = stored(links.select("x.a", "x.b").where("a <> b").distinct(), "links")
        now = _state(links)
        if now == before:
            break
        before = now
    stars = links.groupBy("a").agg(F.min("b").alias("b"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())


def dealt(groups: DataFrame, size: int, inner: bool = False) -> DataFrame:
    """``doc_id``, its ``block`` and the ``trees`` in which it meets the rest of its group.

    ``groups`` is a result of :func:`components`.  Groups of up to ``size``
    nodes share trees of about that many; a larger one is cut into blocks of
    half as many, and every two blocks meet in one tree, with ``inner`` also
    each block with itself.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    shards = max(1, -(-groups.count() // size))
    blocks = F.ceil(F.col("n") * 2 / size).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not inner:
        others = F.filter(others, lambda k: k != F.col("block"))
    pairs = F.transform(others, lambda k: F.struct(
        F.col("component").alias("of"), F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b")))
    alone = F.array(F.struct(F.pmod(F.xxhash64("component"), F.lit(shards)).alias("of"), F.lit(-1).alias("a"),
                             F.lit(-1).alias("b")))
    return (groups.join(sizes, "component").withColumn("blocks", blocks).withColumn("block", block)
            .select(F.col("node").alias("doc_id"), "block",
                    F.when(F.col("n") <= size, alone).otherwise(pairs).alias("trees")))
