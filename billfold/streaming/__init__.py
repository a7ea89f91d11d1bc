"""Structured Streaming versions of the ingest, classify, ledger and feedback jobs.

Every stream runs ``foreachBatch`` and writes each micro-batch's output under
its ``batch_id``, overwriting on a retry, so a batch that is replayed after a
failure or restart leaves exactly one copy.  Progress is saved in the
checkpoint only after the batch's output is written: delivery is at least once,
and the final views deduplicate by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with the schema of what is there now.

    ``path`` is a folder that new files arrive in, or a single Parquet file,
    which is then streamed from its folder through a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_until_drained(stream: DataFrame, handler, checkpoint: str, name: str, mode: str = "append") -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch_id={batch_id}"
