"""Incrementally maintain a stored table from a stream with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from grantmill.sources.keyed_table import KeyedTable
from grantmill.sources.schemas import SOURCE_TABLES
from grantmill.sources.staging import Scratch

Transform = Callable[[DataFrame], DataFrame]


def read_source_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving under ``folder``, using the named source table's schema."""
    reader = spark.readStream.schema(SOURCE_TABLES[table_name].stored_schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        folder, recursiveFileLookup=True
    )


class LiveTable:
    """A table maintained by a streaming query, with its data and checkpoint stored in ``folder``.

    ``summarize`` transforms a micro-batch into table rows, and ``combine`` merges those with the
    existing rows for the same keys. Neither is needed if the stream's rows can be upserted as is.
    Only the buckets containing those keys are read or written.

    Spark's checkpoint tracks source offsets, and the table tracks its last committed batch.
    On restart Spark replays the unfinished batch, which is applied only if not already committed.
    There is no watermark, because records can arrive decades late.
    """

    def __init__(
        self,
        stream: DataFrame,
        folder: str,
        schema: str,
        key: Sequence[str],
        summarize: Transform | None = None,
        combine: Transform | None = None,
    ):
        self.table = KeyedTable(stream.sparkSession, folder, schema, key)
        self._stream = stream
        self._checkpoint = f"{folder}/checkpoint"
        self._summarize = summarize
        self._combine = combine

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="5 minutes"``."""
        writer = self._stream.writeStream.option("checkpointLocation", self._checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.outputMode("update").foreachBatch(self._apply).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Every branch evaluates the batch exactly once, as the state store requires even on replay.
        if self.table.has_batch(batch_id):
            batch_df.write.format("noop").mode("overwrite").save()
        elif self._summarize or self._combine:
            self._merge(batch_df, batch_id)
        else:
            self.table.upsert(batch_df, batch_id)

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self._stream.sparkSession
        with Scratch(spark, "batch") as scratch:
            # Read the batch back in the main session so the joins use adaptive query execution,
            # which is disabled for streaming queries.
            path = scratch.new_path("rows")
            batch_df.write.parquet(path)
            updates = spark.read.schema(batch_df.schema).parquet(path)
            if self._summarize:
                updates = scratch.stage(self._summarize(updates), "summary")
            if self._combine:
                updates = self._combine(
                    updates.unionByName(self.table.read_keys_of(updates))
                )
            self.table.upsert(updates, batch_id)
