"""Sources, sinks and deduplication shared by the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from clickwise.execution import default_settings, get_parallelism, get_conf_bytes
from clickwise.functions.sql import to_ddl, with_column_exprs
from clickwise.operators.copies import deduplicate_within_batches
from clickwise.schema import TableSchema
from clickwise.sources.files import is_file
from clickwise.sources.incremental import IncrementalTable
from clickwise.sources.log_files import file_metadata_exprs

# Duplicates and late data can arrive at any time, so state never expires and must be able to exceed memory.
# These are defaults; explicit session settings take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark silently skips files that are more than maxFileAge (one week by default) older than the newest file.
_UNLIMITED_AGE = "365000d"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` with the given ``schema``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(_to_source_path(spark, path))
    )


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from existing and new log files (plain text or gzip) at ``path``."""
    text_df = _create_stream_reader(spark, files_per_batch).text(
        _to_source_path(spark, path), recursiveFileLookup=True
    )
    return with_column_exprs(
        text_df, file_metadata_exprs(spark, path)
    ).withColumnRenamed("value", "raw_line")


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that by default caps batches at about one split per task, so a restart redoes little work."""
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    batch_bytes = get_parallelism(spark) * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return reader.option("maxBytesPerTrigger", batch_bytes)


def _to_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since the streaming file source only accepts directories and globs."""
    parent_dir, separator, name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{name}}}" if is_file(spark, path) else path


def deduplicate_stream(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Spark sends all rows with the same key to one task, so nearby duplicates are dropped before the shuffle
    to limit skew. A heavily duplicated row then reaches that task only once per Arrow batch.
    """
    return deduplicate_within_batches(stream, key_cols).dropDuplicates(list(key_cols))


def start_append_stream(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start appending a stream to a Parquet table with exactly-once semantics."""
    return _start(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", path),
        checkpoint,
        interval,
    )


def start_merge_stream(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    table: IncrementalTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start merging each micro-batch's changes into ``table``, versioned by batch id so replays are idempotent."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.update(batch_id + 1, compute_changes(batch_df)):
            # The batch is already committed, but it must still be consumed for the streaming state to advance.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(merge_batch)
    return _start(stream.sparkSession, writer, checkpoint, interval)


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config at startup, so the defaults only need to be set until then.
    with default_settings(spark, _STATE_STORE_CONFIG):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
