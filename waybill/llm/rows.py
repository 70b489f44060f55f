"""Helpers for keying, sampling and joining corpus rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DOC_KEY = ["key_id", "key_hash"]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a limit.

    Both the JVM and Python hold several off-heap copies of a batch. The setting is read at
    execution time, so it must remain set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 << 20)


def doc_id_col(column: str) -> Column:
    """Cast an id column to long and alias it as ``doc_id``."""
    return F.col(column).cast("long").alias("doc_id")


def text_col(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(F.col(column).cast("string"), lit(""))


def body_col(column: str) -> Column:
    """Return a text column's UTF-8 bytes as ``body``, treating null as an empty string."""
    return text_col(column).cast("binary").alias("body")


def doc_key(id_column: str, *content_cols: Column) -> list[Column]:
    """Build a non-null, two-column join key that is equal for rows with the same id and content.

    Operators work on narrow rows carrying this key and join back to the wide rows afterwards. The
    hash only needs to distinguish rows that share an id, so 64 bits suffice for any corpus size.
    """
    doc_id = F.col(id_column).cast("long")
    hash_cols = [doc_id, *content_cols]
    return [
        coalesce(doc_id, lit(0)).alias("key_id"),
        xxhash64(*(col.isNull() for col in hash_cols), *hash_cols).alias("key_hash"),
    ]


def join_documents(
    selected: DataFrame, docs: DataFrame, key: list[Column]
) -> DataFrame:
    """Join ``selected`` to ``docs`` on :func:`doc_key`, adding the full row as ``document``.

    Rows of ``docs`` that share a key are deduplicated deterministically before the shuffle.
    """
    document = F.col("document")
    deduplicated_docs = (
        docs.select(*key, struct("*").alias("document"))
        .withColumn("tie_break", xxhash64(document.cast("string")))
        .groupBy(*DOC_KEY)
        .agg(max_by(document, "tie_break").alias("document"))
    )
    return selected.join(deduplicated_docs, DOC_KEY)


def bounded_sample(df: DataFrame, fraction: Column, max_rows: int) -> DataFrame:
    """Sample about ``fraction`` of the distinct rows by content hash, up to ``max_rows``."""
    uniform = shiftrightunsigned(xxhash64(*df.columns), 11) / float(1 << 53)
    sampled = df.withColumn("_lot", uniform / fraction).filter(F.col("_lot") < 1)
    return sampled.distinct().orderBy("_lot").limit(max_rows).drop("_lot")
