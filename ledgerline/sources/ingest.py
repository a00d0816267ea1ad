"""Ingest the raw sales tables into typed tables with declared schemas.

Each table is read as stored, projected onto its declared columns
(undeclared columns are ignored, missing ones read as NULL) and cast to
the declared types with ``try_cast``.  A row is rejected when its first
(identifying) column is NULL or when a non-NULL value cannot be held in its
declared type, which includes numbers that it would round.  Accepted rows are written unchanged, repeated rows
included; rejected rows keep their original values as JSON with the
reasons.  Each table is scanned once: both outcomes are written by one job
into one version, split by the ``outcome`` partition column, and read back
with ``read_typed`` and ``read_rejected``.  Versions are published new, so
reruns and resumed runs never double rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.schemas import TABLE_SCHEMAS
from ledgerline.sources.store import latest_path, new_key, publish, read_version, work_root

# Tables ingested at the same time, each as its own Spark jobs; the small
# lookup tables would otherwise leave most task slots idle.
CONCURRENT_TABLES = 4

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# Values of the ``outcome`` partition column.
TYPED = "typed"
REJECTED = "rejected"

REJECT_SCHEMA = T.StructType(
    [T.StructField("original", T.StringType()), T.StructField("reason", T.StringType())]
)


def typed_with_reasons(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns cast to their types, plus ``_reason`` ('' when the row is accepted)
    and ``_original`` (the row as stored, as JSON)."""
    stored = {f.name: f.dataType for f in raw.schema.fields}
    typed: list[Column] = []
    reasons: list[Column] = []
    for field in schema.fields:
        if field.name in stored:
            source = F.col(field.name)
            value = source if stored[field.name] == field.dataType else source.try_cast(field.dataType)
            lost = value.isNull()
            if isinstance(stored[field.name], T.NumericType):  # 3.7 as an id, or a rate with too many decimals
                lost = lost | (value.try_cast(stored[field.name]) != source)
            reasons.append(F.when(source.isNotNull() & lost, F.lit("bad_value:" + field.name)))
        else:
            value = F.lit(None).cast(field.dataType)
        typed.append(value.alias(field.name))
    key = schema.fields[0].name
    key_missing = F.col(key).isNull() if key in stored else F.lit(True)
    reason = F.concat_ws(
        ",", F.array_compact(F.array(F.when(key_missing, F.lit("null_key")), *reasons))
    )
    original = F.to_json(F.struct(*[F.col(c) for c in raw.columns]))
    return raw.select(*typed, reason.alias("_reason"), original.alias("_original"))


def _written_schema(schema: T.StructType) -> T.StructType:
    """Declared columns, the reject columns and the ``outcome`` partition column."""
    return T.StructType(
        [*schema.fields, *REJECT_SCHEMA.fields, T.StructField("outcome", T.StringType())]
    )


def ingest_sales_tables(
    spark: SparkSession,
    tables_dir: str,
    out_root: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Read, type-check and write the eleven raw tables; return per-table row counts.

    Each table goes to ``<out_root>/ingest/<name>`` with its accepted rows
    under ``outcome=typed`` and its rejects under ``outcome=rejected``.  The
    rows written and rejected are read back; the rows read are counted in
    the input.  Passing the same
    ``run_key`` again resumes a stopped run without rewriting tables it
    already committed.
    """
    root = (out_root or work_root(spark)) + "/ingest"
    key = run_key or new_key()

    def ingest_one(name: str) -> tuple[str, int, int, int]:
        schema = TABLE_SCHEMAS[name]
        raw = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
        checked = typed_with_reasons(raw, schema)
        accepted = F.col("_reason") == ""
        rows = checked.select(
            *schema.fieldNames(),
            F.when(~accepted, F.col("_original")).alias("original"),
            F.when(~accepted, F.col("_reason")).alias("reason"),
            F.when(accepted, F.lit(TYPED)).otherwise(F.lit(REJECTED)).alias("outcome"),
        )
        path = publish(rows, f"{root}/{name}", key=key, partition_by=["outcome"])
        written = dict(
            read_version(spark, path, _written_schema(schema)).groupBy("outcome").count().collect()
        )
        typed, rejected = written.get(TYPED, 0), written.get(REJECTED, 0)
        return name, raw.count(), typed, rejected

    previous = spark.conf.get(OPEN_FILES, None)
    spark.conf.set(OPEN_FILES, "2")  # one for each outcome; otherwise each task sorts its rows by outcome
    try:
        with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
            counts = list(pool.map(ingest_one, TABLE_SCHEMAS))
    finally:
        spark.conf.unset(OPEN_FILES) if previous is None else spark.conf.set(OPEN_FILES, previous)
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"
    )


def _latest_outcome(spark: SparkSession, ingest_root: str, name: str, outcome: str) -> DataFrame:
    path = latest_path(spark, f"{ingest_root.rstrip('/')}/{name}")
    if path is None:
        raise FileNotFoundError(f"no ingested version of {name} under {ingest_root}")
    rows = read_version(spark, path, _written_schema(TABLE_SCHEMAS[name]))
    return rows.where(F.col("outcome") == outcome)


def read_typed(spark: SparkSession, ingest_root: str, name: str) -> DataFrame:
    """The accepted rows of the newest ingested version of ``name``, with declared types."""
    typed = _latest_outcome(spark, ingest_root, name, TYPED)
    return typed.select(*TABLE_SCHEMAS[name].fieldNames())


def read_rejected(spark: SparkSession, ingest_root: str, name: str) -> DataFrame:
    """The rejected rows of the newest ingested version of ``name``: original JSON and reasons."""
    return _latest_outcome(spark, ingest_root, name, REJECTED).select(*REJECT_SCHEMA.fieldNames())


# The same counts in plain SQL over the raw tables (used as a test oracle).
# The stored tables already carry the declared types, so only a NULL
# identifying column rejects a row.
INGEST_SALES_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_read, "
    f"COUNT({schema.fields[0].name}) AS rows_written, "
    f"COUNT(*) - COUNT({schema.fields[0].name}) AS rows_rejected FROM {name}"
    for name, schema in TABLE_SCHEMAS.items()
)
