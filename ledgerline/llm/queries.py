"""The corpus operators applied to whole tables of a folder.

Each query takes ``(spark, folder)`` with one Parquet dataset per table and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    fingerprints,
    html_text,
    jaccard_join,
    language,
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    nearest_vectors,
    packing,
    token_alignment,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's target."""
    docs = mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "source"), keep=["doc_id"]).docs
    return docs.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.size("turns")).alias("taken"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat, or nearly repeat, earlier ones."""
    found = line_dedup.remove_repeated_lines(_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc_id", "text", "exact_removed", "near_removed")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    found = html_text.extract_pages(_table(spark, folder, "pages"), keep=["page_id", "url"])
    return found.select("row.*", "text").withColumn("n_chars", F.length("text").cast("long"))


def toxicity_model(spark: SparkSession, folder: str, rows: Column | None = None) -> toxicity.ToxicityModel:
    """A toxicity model from the labelled documents of a folder, or from some of them."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels").select("doc_id", "toxic")
    return toxicity.train(docs if rows is None else docs.filter(rows), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = _fold(5) == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder, ~held_out), keep=["doc_id"])
    return scored.select("row.*", "score", "predicted").select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    found = near_dedup.near_duplicates(_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    vectors = nearest_vectors.integer_vectors(_table(spark, folder, "embeddings"))
    return nearest_vectors.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = _fold(4) == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs, language.learn_profiles(docs.filter(~held_out)), keep=["doc_id"])
    return found.select("row.*", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and their likeness."""
    return fingerprints.compare_edited(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents with nearly the same five-word shingles."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    found = token_alignment.align_tokens(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps")
