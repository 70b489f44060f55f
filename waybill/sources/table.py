"""Keyed Parquet tables with atomic writes.

Plain Parquet supports neither merges nor safe overwrites. Each write is therefore an ordinary Spark
write into a new folder, followed by a small numbered commit file listing the table's folders::

    <table>/data/<write>/segment=<name>/part-*.parquet
    <table>/_commits/<version>.json

A failed write leaves only orphan files, and a reader keeps the snapshot it started with. Rows are
partitioned into segments by integers derived from their key, so a merge scans only the segments
that its rows belong to. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    substring_index,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from waybill.functions.columns import any_of
from waybill.operators.groups import join_null_safe
from waybill.settings import SettingsError, require_settings
from waybill.sources.files import HadoopFolder
from waybill.workspace import cached

# Writing to a segment that has this many folders also compacts its small ones.
MAX_WRITES_PER_SEGMENT = 32
# Up to this many key ranges are pushed down to a scan; more are collapsed into one covering range.
_MAX_PUSHDOWN_RANGES = 64
_SEGMENT_COLUMN = "segment"

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A table at ``path`` with one row per ``key``.

    ``segment_by`` maps columns to integer expressions over them that identify a segment. Scans
    for given rows are filtered to their range of the ``range_by`` column, which enables Parquet
    data skipping. Set ``mostly_new_keys`` if merges rarely match an existing key. A merge then
    compares keys first and rewrites only the folders that contain a match.

    Every write accepts ``progress`` counters, which are committed atomically with the rows. Jobs
    checkpoint their input position there, so it is always consistent with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        segment_by: Mapping[str, Column] | None = None,
        range_by: str | None = None,
        mostly_new_keys: bool = False,
    ):
        require_settings(table_path=path)
        self.spark = spark
        self.path = path
        self.key = tuple(key)
        self._segment_by = dict(segment_by or {})
        self._range_by = range_by
        self._mostly_new_keys = mostly_new_keys
        self._commits = HadoopFolder(spark, f"{path}/_commits")

    def version(self) -> int:
        """Return the latest version, or 0. Versions are consecutive, so use exponential search."""
        latest, stride = 0, 1
        while stride:
            if self._commits.has(f"{latest + stride}.json"):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def progress(self) -> dict[str, int]:
        """Return the committed progress counters."""
        return self._latest().progress

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to the segments and ranges of ``near``."""
        commit = self._latest()
        if not commit.version:
            raise FileNotFoundError(f"No table at {self.path}")
        return (
            self._scan(commit, commit.folders)
            if near is None
            else self._near(commit, near)[1]
        )

    def replace(self, df: DataFrame, **progress: int) -> None:
        """Overwrite the entire table with ``df``."""
        base = self._latest()
        self._commit(base, df, base.folders, progress)

    def upsert(self, df: DataFrame, **progress: int) -> None:
        """Insert new keys and overwrite all columns of existing ones. Keys must be unique."""
        keys = df.select(*self.key)
        self._rewrite(
            df, df, lambda stored: _union(_exclude_keys(stored, keys), df), progress
        )

    def upsert_changed(
        self, df: DataFrame, value_columns: Sequence[str], **progress: int
    ) -> None:
        """Like :meth:`upsert`, but keep stored rows whose ``value_columns`` are unchanged."""
        base = self._latest()
        if not base.version:
            self._commit(base, df, (), progress)
            return
        compare_columns = [*self.key, *value_columns]
        with cached(df):
            folders, candidates = self._near(base, df, _with_folder)
            with cached(self._colliding(candidates, df)) as matched:
                stale_folders = _collect_folders(
                    _exclude_keys(matched, df.select(*compare_columns))
                )
                replaced_folders = stale_folders | self._foldable(folders)
                output = _exclude_keys(df, matched.select(*compare_columns))
                if replaced_folders:
                    output = _union(
                        _exclude_keys(
                            self._scan(base, replaced_folders), output.select(*self.key)
                        ),
                        output,
                    )
                self._commit(base, output, replaced_folders, progress)

    def replace_groups(self, groups: DataFrame, df: DataFrame, **progress: int) -> None:
        """Delete the stored rows that match ``groups`` on its columns, then insert ``df``."""
        self._rewrite(
            groups,
            df,
            lambda stored: _union(_exclude_keys(stored, groups), df),
            progress,
        )

    def merge(self, df: DataFrame, combine: CombineFn, **progress: int) -> None:
        """Apply ``combine`` to the union of the new and stored rows, and write the result."""
        self._rewrite(
            df, combine(df), lambda stored: combine(_union(stored, df)), progress
        )

    def insert_missing(self, df: DataFrame, **progress: int) -> None:
        """Insert only rows with new keys, leaving stored rows unchanged. Keys must be unique."""
        base = self._latest()
        if not base.version:
            self._commit(base, df, (), progress)
            return
        with cached(df):
            # Semi-join against the incoming keys first to avoid shuffling the stored keys.
            existing_keys = self._colliding(self._near(base, df)[1], df).select(
                *self.key
            )
            self._append(base, _exclude_keys(df, existing_keys), lambda x: x, progress)

    def append(self, df: DataFrame, combine: CombineFn, **progress: int) -> None:
        """Append partial aggregates without a key lookup, so write cost scales with the input.

        A key may then have several rows, which readers reduce with ``combine``. It is also
        applied when small folders are compacted, so it must work on any subset of the table.
        """
        self._append(self._latest(), df, combine, progress)

    def superseded_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for retention cleanup.

        This includes the folder of any write that is still in progress.
        """
        active_ids = {folder.partition("/")[0] for folder in self._latest().folders}
        data_dir = HadoopFolder(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{write_id}"
            for write_id in data_dir.names()
            if write_id not in active_ids
        ]

    def _append(
        self, base: _Commit, df: DataFrame, combine: CombineFn, progress: dict[str, int]
    ) -> None:
        folders_to_compact = self._foldable(base.folders)
        if folders_to_compact:
            df = combine(_union(self._scan(base, folders_to_compact), df))
        self._commit(base, df, folders_to_compact, progress)

    def _rewrite(
        self,
        source_df: DataFrame,
        initial_df: DataFrame,
        transform: CombineFn,
        progress: dict[str, int],
    ) -> None:
        """Transform folders affected by ``source_df``, or create the table from ``initial_df``."""
        base = self._latest()
        if not base.version:
            self._commit(base, initial_df, (), progress)
            return
        with cached(source_df):
            folders, candidates = self._near(base, source_df, _with_folder)
            if self._mostly_new_keys:
                folders = _collect_folders(
                    self._colliding(candidates, source_df)
                ) | self._foldable(folders)
            self._commit(base, transform(self._scan(base, folders)), folders, progress)

    def _near(
        self,
        commit: _Commit,
        df: DataFrame,
        transform: CombineFn = lambda stored: stored,
    ) -> tuple[list[str], DataFrame]:
        """Return the folders that may contain keys of ``df``, and their rows in those key ranges.

        Segment columns missing from ``df`` are not used for pruning.
        """
        indices = [i for i, name in enumerate(self._segment_by) if name in df.columns]
        if not indices:
            return commit.folders, transform(self._scan(commit, commit.folders))
        has_range_column = self._range_by in df.columns
        column = col(self._range_by) if has_range_column else lit(0)
        # Collect timestamps as epoch microseconds to avoid conversion to the driver's time zone.
        is_timestamp = (self._range_by, "timestamp") in df.dtypes
        value, to_bound = (
            (unix_micros(column), timestamp_micros) if is_timestamp else (column, lit)
        )
        segment_bounds = (
            df.groupBy(array(*(self._name_parts()[i] for i in indices)))
            .agg(F.min(value), F.max(value))
            .collect()
        )
        segments = {tuple(name) for name, _, _ in segment_bounds}
        folders = [
            f
            for f in commit.folders
            if tuple(_parse_segment_name(f)[i] for i in indices) in segments
        ]

        ranges = [(low, high) for _, low, high in segment_bounds if low is not None]
        if len(ranges) > _MAX_PUSHDOWN_RANGES:
            ranges = [(min(low for low, _ in ranges), max(high for _, high in ranges))]
        predicates = [
            column.between(to_bound(lit(low)), to_bound(lit(high)))
            for low, high in ranges
        ]
        stored = transform(self._scan(commit, folders))
        return folders, stored.filter(any_of([column.isNull(), *predicates]))

    def _colliding(self, stored: DataFrame, df: DataFrame) -> DataFrame:
        """Return the stored rows that match ``df`` on all the key columns present in ``df``."""
        join_keys = [name for name in self.key if name in df.columns]
        return join_null_safe(stored, df.select(*join_keys), join_keys, "left_semi")

    def _foldable(self, folders: Iterable[str]) -> set[str]:
        """Select folders to compact from segments that have reached the folder limit.

        The largest folders are skipped while they exceed all smaller ones combined.
        """
        by_segment: dict[tuple[str, ...], list[str]] = {}
        for folder in folders:
            by_segment.setdefault(_parse_segment_name(folder), []).append(folder)
        folders_to_compact = set()
        for segment_folders in (
            group
            for group in by_segment.values()
            if len(group) >= MAX_WRITES_PER_SEGMENT
        ):
            data_dir = HadoopFolder(self.spark, f"{self.path}/data")
            by_size = sorted(
                (data_dir.size_of(folder), folder) for folder in segment_folders
            )
            while len(by_size) > 2 and by_size[-1][0] > sum(
                size for size, _ in by_size[:-1]
            ):
                by_size.pop()
            folders_to_compact.update(folder for _, folder in by_size)
        return folders_to_compact

    def _name_parts(self) -> list[Column]:
        exprs = self._segment_by.values() or [lit(0)]
        return [
            coalesce(expr.cast("long").cast("string"), lit("null")) for expr in exprs
        ]

    def _latest(self) -> _Commit:
        version = self.version()
        if not version:
            return _Commit()
        fields = json.loads(self._commits.read_text(f"{version}.json"))
        if "folders" not in fields:
            raise SettingsError(
                f"The table at {self.path} has the layout of version 0.1"
            )
        return _Commit(**fields)

    def _scan(self, commit: _Commit, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in folders]
        return self.spark.read.schema(StructType.fromJson(commit.schema)).parquet(
            *paths
        )

    def _commit(
        self,
        base: _Commit,
        df: DataFrame,
        replaced_folders: Iterable[str],
        progress: dict[str, int],
    ) -> None:
        write_id = uuid.uuid4().hex
        folder = HadoopFolder(self.spark, f"{self.path}/data/{write_id}")
        segmented_df = df.withColumn(
            _SEGMENT_COLUMN, concat_ws("_", *self._name_parts())
        )
        if self._segment_by:
            # Rebalancing coalesces small segments into one file each and splits large ones.
            segmented_df = segmented_df.hint("rebalance", _SEGMENT_COLUMN)
            segmented_df = segmented_df.sortWithinPartitions(_SEGMENT_COLUMN, *self.key)
        segmented_df.write.partitionBy(_SEGMENT_COLUMN).parquet(folder.path)

        folders = sorted(set(base.folders).difference(replaced_folders))
        folders += [
            f"{write_id}/{name}" for name in folder.names(f"{_SEGMENT_COLUMN}=*")
        ]
        schema = df.schema.jsonValue()
        commit = _Commit(base.version + 1, schema, folders, base.progress | progress)
        self._commits.publish_text(f"{commit.version}.json", json.dumps(asdict(commit)))


def _parse_segment_name(folder: str) -> tuple[str, ...]:
    return tuple(folder.partition("=")[2].split("_"))


def _with_folder(stored: DataFrame) -> DataFrame:
    relative_path = substring_index("_metadata.file_path", "/", -3)
    return stored.withColumn("_folder", substring_index(relative_path, "/", 2))


def _collect_folders(stored: DataFrame) -> set[str]:
    return {folder for (folder,) in stored.select("_folder").distinct().collect()}


def _exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    return join_null_safe(df, keys, keys.columns, "left_anti")


def _union(stored: DataFrame, df: DataFrame) -> DataFrame:
    return stored.unionByName(df, allowMissingColumns=True)


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
