"""Transaction topics: a folder of JSON lines, or a Kafka topic.

Both read into ``seq, topic, value`` rows, the shape the change-row reader
takes.  For a folder, ``seq`` comes from the data (a ``seq`` column of a
Parquet feed); Kafka records are ordered by (partition, offset), which is the
order a consumer sees within a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_MISSING = (
    "the Kafka source is not on this cluster's classpath; add the spark-sql-kafka package "
    "or read the topic from files"
)


def _kafka(reader, options: dict[str, str]):
    try:
        return reader.format("kafka").options(**options).load()
    except Exception as exc:
        if "kafka" in str(exc).lower() and ("not find" in str(exc).lower() or "failed to find" in str(exc).lower()):
            raise RuntimeError(KAFKA_MISSING) from exc
        raise


def read_topic(spark: SparkSession, source: str | dict[str, str], stream: bool = False) -> DataFrame:
    """Topic records as ``seq, topic, value``.

    ``source`` is a Parquet feed path with those columns, or Kafka options
    (``kafka.bootstrap.servers`` and ``subscribe``).  ``stream`` reads it as a
    stream.
    """
    if isinstance(source, dict):
        raw = _kafka(spark.readStream if stream else spark.read, source)
        seq = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
        return raw.select(seq.alias("seq"), "topic", F.col("value").cast("string").alias("value"))
    if stream:
        from billfold.streaming import file_stream

        return file_stream(spark, source).select("seq", "topic", "value")
    return spark.read.parquet(source).select("seq", "topic", "value")


def write_topic_kafka(records: DataFrame, options: dict[str, str], topic: str) -> None:
    """Publish ``id, value`` records to a Kafka topic, keyed by id."""
    out = records.select(F.col("id").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    try:
        out.write.format("kafka").options(**options).option("topic", topic).save()
    except Exception as exc:
        if "kafka" in str(exc).lower() and ("not find" in str(exc).lower() or "failed to find" in str(exc).lower()):
            raise RuntimeError(KAFKA_MISSING) from exc
        raise
