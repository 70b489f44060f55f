"""Streaming exact deduplication with state that never expires.

The RocksDB state store has one entry per digest: the id of the first document with that digest, and
a locator (file and row) for its text. A later document with the same digest is a candidate
duplicate. Both texts are then fetched by locator and compared in full, so a hash collision can
never merge different texts. Every result is appended to a ledger.

The stateful shuffle carries only digests and locators, and duplicates are combined map-side.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    lower,
    pmod,
    raise_error,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.llm.rows import doc_key, doc_id_col, text_col, join_documents
from waybill.operators.groups import (
    BROADCAST_ROWS,
    get_shuffle_partitions,
    with_group_totals,
)
from waybill.streaming.runner import ONCE, start_foreach_batch
from waybill.workspace import Scratch, materialize

LOCATOR_COLUMNS = ["file", "row"]
FIRST_LOCATOR_COLUMNS = ["first_file", "first_row"]

# Prune the source by file name for up to this many files; above that, scan all files.
MAX_NAMED_FILES = 10_000


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet files that arrive in ``source``, a directory or a glob.

    The state and ledger are stored in ``folder``. Source files must not be moved or deleted, since
    the locators reference them. A backlog is split into micro-batches of about ``batch_bytes``.
    """

    spark: SparkSession
    source: str
    folder: str
    id_column: str = "doc_id"
    text_column: str = "text"
    digest: Callable[[Column], Column] = sha256
    batch_bytes: int = 1 << 40

    def start(self, mode: str = ONCE) -> StreamingQuery:
        """Start a streaming query over the files that earlier runs have not processed."""
        reader = self.spark.readStream.schema(
            self.spark.read.parquet(self.source).schema
        )
        source_df = reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(
            self.source
        )
        new_docs = self._located(source_df).withColumn(
            "digest", self.digest(col("text"))
        )
        # Order by batch timestamp first, so a state entry never changes once it is created.
        state = (
            new_docs.withColumn("seen_at", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("seen_at", *LOCATOR_COLUMNS, "doc_id")).alias("first"))
        )
        docs_and_state = new_docs.drop("text").unionByName(
            state, allowMissingColumns=True
        )
        return start_foreach_batch(
            docs_and_state, self._record, f"{self.folder}/checkpoint", mode
        )

    def groups(self) -> DataFrame:
        """Return the duplicate group of each document processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Among
        identical texts, the row with the largest id is kept, and null ids sort lowest. If several
        rows share that id, only one is kept. Null text is treated as the empty string.
        """
        # Deduplicate the ledger, since a replayed micro-batch appends the same rows again.
        ledger = self.spark.read.parquet(f"{self.folder}/ledger").distinct()
        row_key = struct("doc_id", *LOCATOR_COLUMNS)
        return with_group_totals(
            ledger,
            ["first_id", *FIRST_LOCATOR_COLUMNS, "variant"],
            LOCATOR_COLUMNS,
            keeper=(F.max, row_key),
            group_size=(F.sum, lit(1)),
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (row_key == col("keeper")).alias("kept"),
            lower(F.hex("digest")).alias("digest"),
        )

    def _located(self, source_df: DataFrame) -> DataFrame:
        return source_df.select(
            doc_id_col(self.id_column),
            text_col(self.text_column).alias("text"),
            xxhash64(source_df.metadataColumn("_metadata")["file_path"]).alias("file"),
            source_df.metadataColumn("_metadata")["row_index"].alias("row"),
        )

    def _record(self, batch: DataFrame) -> None:
        """Join the batch's documents to the state on digest and append the results to the ledger."""
        with Scratch(self.spark) as scratch:
            rows = scratch.store(batch)
            state = rows.filter(col("first").isNotNull()).select(
                "digest",
                col("first.doc_id").alias("first_id"),
                col("first.file").alias("first_file"),
                col("first.row").alias("first_row"),
            )
            new_docs = rows.filter(col("first").isNull()).drop("first")
            matched = scratch.store(new_docs.join(state, "digest"))
            candidates = matched.filter(
                array(*LOCATOR_COLUMNS) != array(*FIRST_LOCATOR_COLUMNS)
            )
            verified = matched.join(
                self._collisions(candidates, scratch), LOCATOR_COLUMNS, "left"
            )
            verified.write.mode("append").parquet(f"{self.folder}/ledger")

    def _collisions(self, candidates: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the candidates whose text differs from the original, with it as ``variant``.

        Candidates are salted to avoid skew, and the original's text is replicated to each salt.
        """
        salt = pmod(
            xxhash64(*LOCATOR_COLUMNS), lit(4 * get_shuffle_partitions(candidates))
        )
        salted = candidates.select(
            *LOCATOR_COLUMNS, *FIRST_LOCATOR_COLUMNS, salt.alias("salt")
        )
        originals = salted.select(
            *FIRST_LOCATOR_COLUMNS, *FIRST_LOCATOR_COLUMNS, "salt"
        ).toDF(*salted.columns)
        texts = self._fetch(scratch.store(salted.union(originals.distinct())))

        is_original = array(*LOCATOR_COLUMNS) == array(*FIRST_LOCATOR_COLUMNS)
        window = Window.partitionBy(*FIRST_LOCATOR_COLUMNS, "salt")
        missing_file_error = raise_error(
            f"A file that the state refers to has left {self.source}"
        )
        return (
            texts.withColumn(
                "original", F.max(when(is_original, col("text"))).over(window)
            )
            .filter(col("text") != coalesce("original", missing_file_error))
            .select(*LOCATOR_COLUMNS, col("text").alias("variant"))
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the text at each locator, pruning unreferenced files (see ``MAX_NAMED_FILES``)."""
        texts = self._located(self.spark.read.parquet(self.source)).drop("doc_id")
        files = [
            row.file
            for row in locators.select("file").distinct().take(MAX_NAMED_FILES + 1)
        ]
        if len(files) <= MAX_NAMED_FILES:
            texts = texts.filter(col("file").isin(files))
        can_broadcast = locators.count() <= BROADCAST_ROWS
        return texts.join(
            broadcast(locators) if can_broadcast else locators, LOCATOR_COLUMNS
        )


def find_duplicate_groups(
    spark: SparkSession, source: str, **options: object
) -> DataFrame:
    """Process all source files with a new :class:`DedupStream` and return its duplicate groups."""
    with Scratch(spark) as scratch:
        stream = DedupStream(spark, source, scratch.new_path(), **options)
        stream.start().awaitTermination()
        return materialize(stream.groups())


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id and all of its columns."""
    with Scratch(docs.sparkSession) as scratch:
        source = scratch.new_path()
        docs.select(
            doc_id_col(id_column), text_col(text_column).alias("text")
        ).write.parquet(source)
        groups = find_duplicate_groups(docs.sparkSession, source)
    retained_keys = groups.filter("kept").select(*doc_key("doc_id", unhex("digest")))
    join_key = doc_key(id_column, sha256(text_col(text_column)))
    return join_documents(retained_keys, docs, join_key).select("document.*")
