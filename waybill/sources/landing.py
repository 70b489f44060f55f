"""The landing zone: an append-only folder of JSON Lines files and its commit log."""

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    input_file_name,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    timestamp_millis,
    unix_seconds,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from waybill.model import COMMIT_COLUMNS, ENVELOPE_COLUMNS, LINE_COLUMNS, to_ddl
from waybill.operators.groups import lookup_join
from waybill.settings import require_settings
from waybill.sources.files import HadoopFolder
from waybill.sources.table import VersionedTable
from waybill.workspace import materialize

log = logging.getLogger(__name__)

DATA_FILE_GLOB = "part-*.json"
_COMMIT_LOG = "_spark_metadata"


def is_data_file() -> Column:
    """Return whether the relative path in ``file_name`` matches the sink's data file pattern."""
    name = col("file_name")
    return name.startswith("part-") & name.endswith(".json") & ~name.contains("/")


class LostFilesError(FileNotFoundError):
    """Committed files that a job has not yet read are missing or truncated."""


class CommittedLanding(Protocol):
    """The landing zone interface required by incremental loads."""

    def commits(self) -> DataFrame:
        """Return one row per committed file, with the batch that wrote it."""

    def lines_of(self, commits: DataFrame) -> DataFrame:
        """Return the lines of the files listed in ``commits``."""


class FileLedger:
    """Tracks the files that a job has processed, across landing folders.

    Batch ids cannot be used for this: they restart in every folder and are lost when the sink
    compacts its log.
    """

    IDENTITY = ("file_name", "size_bytes", "modified_at")

    def __init__(self, spark: SparkSession, path: str):
        self._files = VersionedTable(spark, path)

    def unseen(self, commits: DataFrame) -> DataFrame:
        """Return the commits that are not currently in the ledger."""
        if not self._files.exists():
            return commits
        return commits.join(self._files.read(), list(self.IDENTITY), "left_anti")

    def record(self, commits: DataFrame) -> None:
        """Mark commits as processed. Call this only after their lines are durably stored."""
        self._files.append(commits.select(*self.IDENTITY), DataFrame.distinct)


@dataclass(frozen=True)
class LandingExport:
    """A landing zone that was exported as a table of lines and a table of commits."""

    all_lines: DataFrame
    all_commits: DataFrame

    def commits(self) -> DataFrame:
        """Return one row per committed file, with the batch that wrote it."""
        return self.all_commits

    def lines_of(self, commits: DataFrame) -> DataFrame:
        """Return the exported lines of the files listed in ``commits``."""
        return _filter_to_committed_files(self.all_lines, commits)


class LandingFolder:
    """A landing zone on a file system, written by Spark's exactly-once file sink.

    For lines read from here, ``line_no`` is a struct that serves only as a sort key, since
    numbering them would take an extra pass. Use :func:`with_line_numbers` for the actual numbers.

    With ``skip_lost``, missing or truncated files log a warning instead of raising an error.
    """

    def __init__(self, spark: SparkSession, path: str, skip_lost: bool = False):
        require_settings(landing_folder=path)
        self.spark = spark
        self.path = path
        self.skip_lost = skip_lost

    def writer(self, envelopes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends one line per envelope, omitting null fields."""
        HadoopFolder(self.spark, self.path).create()
        return (
            envelopes.writeStream.format("json")
            .outputMode("append")
            .options(path=self.path, timeZone="UTC", ignoreNullFields="true")
        )

    def envelopes(self) -> DataFrame:
        """Read the committed envelopes. Assumes only the ingest job has written to the folder."""
        return self.spark.read.schema(to_ddl(ENVELOPE_COLUMNS)).json(
            self.path, mode="FAILFAST"
        )

    def lines(self) -> DataFrame:
        """Read the lines of all existing data files, including those left by failed attempts."""
        return self._lines(lit(True))

    def remaining_lines(self, commits: DataFrame) -> DataFrame:
        """Read the lines of the committed files that have not been cleaned up."""
        return _filter_to_committed_files(self.lines(), commits)

    def commits(self) -> DataFrame:
        """Return one row per file in the sink's commit log.

        The sink periodically compacts old batches into one log file; once their original log
        files are cleaned up, their data files are attributed to the compaction batch.
        """
        commit_log = HadoopFolder(self.spark, f"{self.path}/{_COMMIT_LOG}")
        if not commit_log.has_match("[0-9]*"):
            return self.spark.createDataFrame([], to_ddl(COMMIT_COLUMNS))
        # Use the RDD API because DataFrame readers ignore files in a sink's log folder.
        lines = self.spark.sparkContext.textFile(
            f"{commit_log.path}/[0-9]*", minPartitions=1
        )
        batch_id = regexp_extract(input_file_name(), r"(\d+)(\.compact)?$", 1).cast(
            "bigint"
        )
        entry = from_json("value", "path string, size bigint, modificationTime bigint")
        return (
            self.spark.createDataFrame(lines, "string")
            .filter(col("value").startswith("{"))
            .select(batch_id.alias("batch_id"), entry.alias("entry"))
            .groupBy(_relative_file_name("entry.path").alias("file_name"))
            .agg(
                F.min("batch_id").alias("batch_id"),
                F.max("entry.size").alias("size_bytes"),
                timestamp_millis(F.max("entry.modificationTime")).alias("modified_at"),
            )
        )

    def lines_of(self, commits: DataFrame) -> DataFrame:
        """Read the lines of the files listed in ``commits``, checking that they all exist.

        Older files are pruned from Spark's file listing, so they are never opened. The listing
        is taken before the check, so a file deleted in between fails the read.
        """
        (since,) = commits.agg(unix_seconds(F.min("modified_at"))).first()
        is_recent = unix_seconds("_metadata.file_modification_time") >= lit(since)
        lines = _filter_to_committed_files(self._lines(is_recent), commits)
        self.check_present(commits)
        return lines

    def check_present(self, commits: DataFrame) -> None:
        """Raise :class:`LostFilesError` if a committed file is missing, truncated or stale."""
        lost_files = commits
        if self._has_data_files():
            listing = self.spark.read.format("binaryFile").load(
                f"{self.path}/{DATA_FILE_GLOB}"
            )
            is_intact = (
                (col("file_name") == _relative_file_name("path"))
                & (col("length") >= col("size_bytes"))
                & (unix_seconds("modificationTime") >= unix_seconds("modified_at"))
            )
            lost_files = commits.join(listing, is_intact, "left_anti")
        count, first_file = (
            lost_files.filter("size_bytes > 0")
            .agg(F.count("*"), F.min("file_name"))
            .first()
        )
        message = f"{count} committed files are gone from {self.path} or cut short, first {first_file}"
        if count and not self.skip_lost:
            raise LostFilesError(message)
        if count:
            log.warning("%s", message)

    def _has_data_files(self) -> bool:
        return HadoopFolder(self.spark, self.path).has_match(DATA_FILE_GLOB)

    def _lines(self, predicate: Column) -> DataFrame:
        """Read matching lines. Each file split is read in order, so its ids are consecutive."""
        if not self._has_data_files():
            return self.spark.createDataFrame([], to_ddl(LINE_COLUMNS))
        sort_key = struct(
            col("_metadata.file_block_start").alias("split_start", metadata={}),
            monotonically_increasing_id().alias("line_id"),
        )
        return (
            self.spark.read.text(f"{self.path}/{DATA_FILE_GLOB}")
            .filter(predicate)
            .select(
                _relative_file_name("_metadata.file_path").alias("file_name"),
                sort_key.alias("line_no"),
                make_valid_utf8("value").alias("line_text"),
            )
        )


def with_line_numbers(subset: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the actual ``line_no`` for a subset of ``lines`` from per-split line counts.

    Both inputs must derive from the same cached or stored rows. Lines that are already numbered
    are returned unchanged.
    """
    if not isinstance(lines.schema["line_no"].dataType, StructType):
        return subset
    split_start = col("line_no.split_start")
    line_id = col("line_no.line_id")
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    line_offsets = materialize(
        lines.groupBy("file_name", split_start.alias("split_start"))
        .agg(F.count("*").alias("lines"), F.max(line_id).alias("last_id"))
        .select(
            "file_name",
            "split_start",
            (cumulative_lines - col("last_id")).alias("shift"),
        )
    )
    keyed_subset = subset.withColumn("split_start", split_start)
    return (
        lookup_join(
            keyed_subset,
            line_offsets,
            ["file_name", "split_start"],
            ["line_no"],
            "inner",
        )
        .withColumn("line_no", line_id + col("shift"))
        .select(*subset.columns)
    )


def _filter_to_committed_files(lines: DataFrame, commits: DataFrame) -> DataFrame:
    return lookup_join(
        lines, commits.select("file_name"), ["file_name"], ["line_no"], "left_semi"
    )


def _relative_file_name(uri_column: str) -> Column:
    """Extract the file name, including its parent folder if that matches the data file glob."""
    with_parent = substring_index(uri_column, "/", -2)
    is_nested = with_parent.startswith("part-") & with_parent.contains(".json/")
    name = when(is_nested, with_parent).otherwise(substring_index(uri_column, "/", -1))
    return url_decode(replace(name, lit("+"), lit("%2B")))
