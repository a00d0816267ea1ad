"""Turn a raw document table into packed training sequences.

Each stage works on all rows that the stage before it kept, and is stored
before the next one starts. All but the last return the columns of the
document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import line_dedup, mixing, near_dedup, packing, toxicity
from ledgerline.llm.frames import stored, wrapped
from ledgerline.llm.queries import toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labelled ones, does not reject."""
    return toxicity.score(docs, toxicity_model(spark, sf_dir)).filter("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones.

    A document goes if nothing but blank lines is left of it; one that was
    blank before stays. ``n_chars`` is set to the new length.
    """
    found = line_dedup.remove_repeated_lines(docs)
    kept = found.filter((F.col("exact_removed") + F.col("near_removed") == 0) | F.col("text").rlike(r"\S"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = F.col("exact_removed") + F.col("near_removed") > 0
        length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    return kept.select(row.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so repeated rows count as duplicates,
    different texts under one id do not, and rows without an id are grouped
    like any other. They come last, so a row with an id is kept before them.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id"), F.xxhash64("text").alias("text"))
    found = near_dedup.near_duplicates(wrapped(docs, doc_id=identity, text=F.col("text")), keep=["row"])
    return found.filter(F.col("doc_id") == F.col("component_id")).dropDuplicates(["component_id"]).select("row.row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.mix(docs).taken()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, placed in fixed-length sequences."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
