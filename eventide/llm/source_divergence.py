"""How the words of each source differ from those of its language and of its other sources."""

from __future__ import annotations

import string

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.storage import stored

# What separates terms: every ASCII character but letters.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
# Stands between a language in hexadecimal digits and a term.
MARK = "\x01"


def _lower(text: F.Column) -> F.Column:
    """``text`` with only A-Z in lower case; plain ASCII takes the faster way."""
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(letters)


def _share(count: str, total: str, kept: str) -> F.Column:
    """Smoothed share of a term in billionths, from 1 up; decimals keep it exact at any count."""
    return F.expr(f"1 + (CAST(1000000000 AS DECIMAL(10)) * CAST({count} + 5 AS DECIMAL(19))) "
                  f"DIV CAST({total} + 5 * {kept} AS DECIMAL(19))")


def term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Kept terms (``lang, term, id``) and their counts per group (``lang, source, id, count``).

    Terms carry their language, so one vocabulary holds that of every language
    and a term's documents are those of its language.
    """
    lead = F.concat(F.hex("lang"), F.lit(MARK))
    led = F.concat(lead, F.regexp_replace(_lower(F.col("text")), F.lit(NO_TERM), F.concat(F.lit(" "), lead)))
    listed = docs.select("source", F.array_remove(F.split(led, " "), lead).alias("terms"))
    model = CountVectorizer(inputCol="terms", outputCol="counts", minDF=float(min_docs), vocabSize=2**31 - 1).fit(listed)
    spark = docs.sparkSession
    words = [(k, bytes.fromhex(lang).decode(), term) for k, (lang, term) in enumerate(w.split(MARK) for w in model.vocabulary)]
    vocabulary = spark.createDataFrame(words, "id int, lang string, term string")
    vector = F.unwrap_udt("counts")
    entry = F.explode(F.arrays_zip(vector["indices"].alias("id"), vector["values"].alias("n")))
    counted = (model.transform(listed).select("source", entry.alias("entry")).groupBy("source", "entry.id")
               .agg(F.sum(F.col("entry.n").cast("long")).alias("count")))
    return vocabulary, counted.join(vocabulary.select("id", "lang"), "id").select("lang", "source", "id", "count")


def _pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum over all kept terms of the difference in share, for each two sources of a language.

    Only terms that occur in both sources are met in pairs.  For a term that
    one of them lacks the other share is that source's ``absent``, so a count
    of terms per share is enough.
    """
    a, b = shares.alias("a"), shares.alias("b")
    both = (a.join(b, ["lang", "id"]).where("a.source < b.source")
            .groupBy("lang", "a.source", F.col("b.source").alias("item"))
            .agg(F.count("*").alias("both"),
                 F.sum(F.expr("abs(a.share - b.share) - abs(a.share - b.absent) - abs(b.share - a.absent)")).alias("nearer")))
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "both", "nearer"))
    levels = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("n"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"), F.col("terms").alias("other_terms"))
    alone = (levels.join(other, "lang").where("source <> item").groupBy("lang", "source", "item")
             .agg(F.sum(F.expr("n * abs(share - other_absent)")).alias("alone")))
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("other_alone"))
    key = ["lang", "source", "item"]
    met = groups.join(other, "lang").where("source <> item")
    for part in (both, alone, back):
        met = met.join(part, key, "left")
    return met.selectExpr(*key, """CAST(coalesce(alone, 0) + coalesce(other_alone, 0) + coalesce(nearer, 0)
        + (kept - terms - other_terms + coalesce(both, 0)) * coalesce(abs(absent - other_absent), 0) AS BIGINT) AS value""")


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Distance of each source to every other one of its language, and the terms it uses more than the language does.

    ``docs`` needs ``lang, source, text``; a null counts as an empty text in
    each.  Terms are runs of letters (all characters beyond ASCII count as
    such) with A-Z in lower case.  A language keeps those in at least
    ``min_docs`` of its documents; every row is a document, repeated or not.
    A kept term's share is ``1 + floor(10**9 * (count + 5) / (N + 5 * V))``,
    with ``N`` counts of ``V`` kept terms in all.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` an
    item is another source of the language, its value the summed difference in
    share over all kept terms.  In part ``term`` an item is one of the ``top``
    terms whose share in the source exceeds that in the language most.  Ranks
    go by value, the greatest first, then by item.  A source without terms
    still meets all others; a language without kept terms has distances of 0.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    vocabulary, counts = term_counts(docs, min_docs)
    counts = stored(counts, "term-counts")
    kept = vocabulary.groupBy("lang").agg(F.count("*").alias("kept"))
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("terms"))
    groups = (docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(kept, "lang", "left")
              .na.fill(0, ["total", "terms", "kept"])
              .withColumn("absent", F.when(F.col("kept") > 0, _share("0", "total", "kept"))))
    groups = stored(groups, "source-groups")
    shares = counts.join(groups.drop("terms"), ["lang", "source"]).withColumn("share", _share("count", "total", "kept"))
    shares = shares.select("lang", "source", "id", "share", "absent")
    whole = (counts.groupBy("lang", "id").agg(F.sum("count").alias("count"))
             .join(groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kept").alias("kept")), "lang")
             .select("id", _share("count", "total", "kept").alias("usual")))
    more = shares.join(whole, "id").where("share > usual").join(vocabulary.select("id", "term"), "id")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda found, part: found.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    terms = ranked(more.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value")), "term")
    return ranked(_pair_distances(shares, groups), "pair").unionByName(terms.where(F.col("rank") <= top))
