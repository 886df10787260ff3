"""Each operator bound to a folder of ``<table>.parquet`` inputs, as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    fingerprints,
    language,
    near_vectors,
    packing,
    piece_models,
    pseudo_likelihood,
    quality,
    repeated_lines,
    repeated_passages,
    similar_texts,
    source_divergence,
    web_archives,
)
from eventide.session import scratch_path, ship_package


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to it again."""
    return piece_models.encode_pieces(_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, base, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.train(docs))
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from labelled ones that are not held out; from 0.3 on it counts as good."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    trees = quality.train(docs, labels.where(~language.held_out()).select("doc_id", F.col("quality").alias("label")))
    found = quality.score(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", language.held_out().alias("held_out"), F.col("quality").alias("score"),
                        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited form, with their likeness."""
    return fingerprints.compare_with_edit(_table(spark, base, "documents"))


def line_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the three-line runs that occurred before."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return repeated_lines.remove_repeated_lines(docs)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on the same corpus."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    counts = pseudo_likelihood.corpus_counts(docs, tokenizer)
    found = pseudo_likelihood.score(docs, tokenizer, counts, pseudo_likelihood.train(docs, tokenizer, counts))
    return found.select("doc_id", "n_words", "log_likelihood", "per_word")


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Links, group and representative of every vector among those with a cosine of 0.9 or more."""
    return near_vectors.link_near(_table(spark, base, "embeddings"), threshold=0.9)


def passage_dedup(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    found = repeated_passages.remove_repeated_passages(_table(spark, base, "documents").select("doc_id", "text"))
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose runs of three words are at least 90 percent alike."""
    return similar_texts.group_similar(_table(spark, base, "documents"), words=3, percent=90)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as its record in compressed web archives, written below the shared folder and read back."""
    pages, folder = _table(spark, base, "pages"), scratch_path(spark, "archives")
    web_archives.write_archives(pages, folder, web_archives.train_dictionary(pages))
    page = lambda name: F.replace(name, F.lit("urn:page:"), F.lit("")).try_cast("long")
    return web_archives.read_archives(spark, folder, payloads=False).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page(F.col("refers_to")).alias("refers_to"), "uri", "fault")


def source_audit(spark: SparkSession, base: str) -> DataFrame:
    """How far the words of each source are from its language and from the language's other sources."""
    return source_divergence.audit_sources(_table(spark, base, "documents"), min_docs=30, top=50)
