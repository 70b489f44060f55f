"""Scratch directories and intermediate results that survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waybill.settings import SettingsError
from waybill.sources.files import HadoopFolder

# Once a result is on shared storage, its shuffle files only waste local disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a single-process session may go without the setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SettingsError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config defaults for keys that the session has not already set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back to truncate its lineage.

    Spark can then plan using its actual size. The files are deleted when the application exits.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    materialized = _write_and_read_back(rows.sparkSession, rows, path)
    HadoopFolder(rows.sparkSession, path).discard_at_exit()
    return materialized


class Scratch:
    """A temporary shared directory for one job's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = HadoopFolder(spark, new_scratch_path(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        self._folder.create()
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def new_path(self) -> str:
        """Return a unique path under the scratch directory."""
        return f"{self._folder.path}/{uuid.uuid4().hex}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the files are deleted when the context exits."""
        return _write_and_read_back(self._spark, rows, self.new_path())


def _write_and_read_back(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame for multiple actions. Lost blocks are recomputed from lineage."""
    if rows.storageLevel.useDisk or rows.storageLevel.useMemory:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
