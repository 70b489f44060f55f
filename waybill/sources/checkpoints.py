"""Read the offsets in a Kafka stream's checkpoint folder as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json

from waybill.model import CHECKPOINT_COLUMNS, to_ddl
from waybill.sources.files import HadoopFolder


def read_checkpoint(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return one row per planned batch and partition, with the batch's exclusive end offset.

    Spark logs each planned batch in a numbered file under ``offsets``, where a Kafka source has
    one JSON line of topics, partitions and offsets, and commits it with a file of the same name
    under ``commits``. Other sources have no such line and produce no rows.
    """
    offset_log = HadoopFolder(spark, f"{checkpoint}/offsets")
    if not offset_log.has_match("[0-9]*"):
        return spark.createDataFrame([], to_ddl(CHECKPOINT_COLUMNS))
    last_committed_id = max(
        map(int, HadoopFolder(spark, f"{checkpoint}/commits").names("[0-9]*")),
        default=-1,
    )
    offsets_by_topic = from_json("value", "map<string, map<string, bigint>>")
    return (
        spark.read.text(f"{offset_log.path}/[0-9]*")
        .select(
            col("_metadata.file_name").cast("bigint").alias("batch_id"),
            col("_metadata.file_modification_time").alias("batch_time", metadata={}),
            explode(offsets_by_topic).alias("topic", "offsets"),
        )
        .select("*", explode("offsets").alias("partition", "end_offset"))
        .withColumn("partition_id", col("partition").cast("bigint"))
        .withColumn("is_committed", col("batch_id") <= last_committed_id)
        .select(*CHECKPOINT_COLUMNS)
    )
