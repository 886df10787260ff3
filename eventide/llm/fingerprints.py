"""Document fingerprints: a Merkle tree over sections, paragraphs and clauses.

A section ends at an empty line, a paragraph at a line break, a clause after
its punctuation mark.  A paragraph's digest covers its text, a section's digest
its paragraphs, the root all sections, so equal roots mean equal texts and
unequal branches lead to an edit.  A fingerprint holds the digests of all nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored

# Hex digits of each digest below the root.
_DIGITS = 8
_CLAUSE_END = r"\n|(?<=[.,;:!?|])\s+"


def merkle_tree(text: Column) -> Column:
    """Root, and per section its digest and its paragraphs' digests."""
    sections = F.transform(
        F.split(text, "\n\n"),
        lambda s: F.transform(F.split(s, "\n"), lambda p: F.md5(p.cast("binary"))))
    nodes = F.transform(sections, lambda p: F.struct(
        F.md5(F.concat_ws(",", p).cast("binary")).alias("digest"), p.alias("paragraphs")))
    root = F.md5(F.concat_ws(",", F.transform(nodes, lambda n: n["digest"])).cast("binary"))
    return F.struct(root.alias("root"), nodes.alias("sections"))


def fingerprint(text: Column) -> Column:
    """The root followed by the distinct digests of all sections, paragraphs and clauses; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    clauses = F.transform(F.split(text, _CLAUSE_END), lambda c: F.lpad(
        F.lower(F.hex(F.shiftrightunsigned(F.xxhash64(c), 32))), _DIGITS, "0"))

    def mark(tree: Column) -> Column:
        branches = F.flatten(F.transform(tree["sections"], lambda s: F.concat(F.array(s["digest"]), s["paragraphs"])))
        nodes = F.concat(F.transform(branches, lambda d: F.left(d, F.lit(_DIGITS))), clauses)
        return F.concat(tree["root"], F.lit(":"), F.array_join(F.array_distinct(nodes), ""))

    # As the only element of an array, the tree is built once for all its uses.
    return F.transform(F.array(merkle_tree(text)), mark)[0]


def _nodes(mark: Column) -> Column:
    return F.regexp_extract_all(F.substring_index(mark, ":", -1), F.lit("[0-9a-f]{%d}" % _DIGITS), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of nodes that the trees of two fingerprinted texts have in common, 0 to 1.

    The roots count as nodes, so only equal texts give 1.
    """
    shared = F.size(F.array_intersect(_nodes(a), _nodes(b)))
    return F.when(a == b, F.lit(1.0)).otherwise(2.0 * shared / (F.size(_nodes(a)) + F.size(_nodes(b)) + 2))


def edited_sections(a: Column, b: Column) -> Column:
    """Zero-based numbers of the sections in which two trees of ``merkle_tree`` differ."""
    n = F.greatest(F.size(a["sections"]), F.size(b["sections"]))
    return F.filter(F.sequence(F.lit(0), n - 1), lambda i: ~F.get(a["sections"], i)["digest"].eqNullSafe(
        F.get(b["sections"], i)["digest"]))


# Ids per bucket of neighbouring documents, as long as there are at most MOST_BUCKETS; a bucket is sorted in one task.
BUCKET_ROWS = 1000
MOST_BUCKETS = 10_000


def _bucket(ids: DataFrame) -> Column:
    """The bucket of a ``doc_id`` among ``ids``: neighbours share one, and all hold about as many rows whatever gaps there are."""
    n = min(ids.count() // BUCKET_ROWS + 1, MOST_BUCKETS)
    if n == 1:
        return F.lit(0)
    shares = [k / n for k in range(1, n)]
    found = sorted(set(ids.agg(F.percentile_approx("doc_id", shares, 10 * n)).first()[0]))
    cuts = F.split(F.lit(",".join(map(str, found))), ",").cast("array<bigint>")
    # Binary search for the number of cuts up to the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(found).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(cuts, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its ``mark``, and text and mark of the next document by ``doc_id``.

    After the last document comes the first.  Ids are cut into buckets of about
    as many rows; each is sorted on its own, and gets the first document of the
    bucket that follows as a guest.  Rows without an id are left out; of rows
    that share an id, any may come first.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    bucket = _bucket(ids).alias("bucket")
    firsts = ids.groupBy(bucket).agg(F.min("doc_id").alias("doc_id"))
    # At most MOST_BUCKETS rows; stored, so that their size is known when the join with the texts is planned.
    guests = stored(firsts.selectExpr("doc_id", "coalesce(lag(bucket) OVER (ORDER BY bucket), "
                                      "max(bucket) OVER ()) AS bucket"), "firsts")
    rows = docs.where("doc_id IS NOT NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), fingerprint(F.col("text")).alias("mark"))
    rows = rows.select("*", bucket, F.lit(False).alias("guest")).unionByName(
        rows.join(guests, "doc_id").withColumn("guest", F.lit(True)))
    order = "OVER (PARTITION BY bucket ORDER BY guest, doc_id)"
    rows = rows.selectExpr("*", f"lead(text) {order} AS next_text", f"lead(mark) {order} AS next_mark")
    return rows.where("NOT guest").drop("guest", "bucket")


def compare_with_edit(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document before and after an edit, and how alike they stay.

    The edit replaces the last half of the code points by as many from the
    beginning of the next document.  Null texts count as empty.
    """
    rows = with_next_text(docs).withColumn("n_chars", F.length("text").cast("long"))
    half = F.expr("cast(n_chars div 2 AS int)")
    edited = F.concat(F.expr("left(text, cast(n_chars - n_chars div 2 AS int))"), F.left("next_text", half))
    rows = rows.withColumn("edited", edited).withColumn("edited_mark", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("mark").alias("fingerprint"), F.col("edited_mark").alias("edited_fingerprint"),
        likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        likeness(F.col("mark"), F.col("next_mark")).alias("near_next"))
