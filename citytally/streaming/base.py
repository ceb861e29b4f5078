"""Base classes for streaming jobs: file source, checkpointing, and append and merge sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from citytally.session import session_settings
from citytally.sources.csv_files import read_feed, stream_feed
from citytally.sources.feeds import Feed
from citytally.sources.filesystem import path_of_uri
from citytally.sources.stored_table import StoredTable

# For jobs with few keys: every state partition writes files in every batch, even if empty.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# For jobs whose state grows with the data: store it on executor disk instead of the JVM heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark skips files that are a week older than the newest, which would drop backfills.
_UNLIMITED_FILE_AGE = "3650000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Records without a `line_no` are numbered from an offset of the batch ID times this value.
_IDS_PER_BATCH = 2**40


class StreamJob(ABC):
    """Streams a feed's files from an inbox folder and maintains a result under `folder`."""

    feed: ClassVar[Feed]
    # Columns required by the job. Defaults to all columns of the feed.
    fields: ClassVar[Sequence[str] | None] = None
    usual_format: ClassVar[str] = "parquet"
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def columns(self) -> list[str]:
        """The columns that the job reads."""
        return list(self.fields or self.feed.types)

    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the input before it is written to the sink."""
        return df

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter: ...

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""

    def _from_csv(
        self, reader: DataStreamReader, inbox: str, **options
    ) -> DataStreamWriter:
        input_df = stream_feed(
            self.spark, reader, inbox, self.feed, self.columns, **options
        )
        return self._with_sink(self.transform(input_df).writeStream)

    def start(
        self,
        inbox: str,
        *,
        file_format: str | None = None,
        files_per_batch: int | None = None,
        interval: str | None = None,
        partitions: int | None = None,
        **csv_options,
    ) -> StreamingQuery:
        """Start the query. It triggers every `interval`, or stops once caught up if none is given.

        Files may be in subfolders of the inbox and must be moved there only once fully written.
        They are processed regardless of age. See `stream_feed` for `csv_options`.
        `partitions` overrides the session's shuffle partitions, but the number of state
        partitions is fixed by the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        file_format = file_format or self.usual_format
        if file_format == "csv":
            writer = self._from_csv(reader, inbox, **csv_options)
        else:
            input_df = reader.load(inbox, file_format, self.feed.schema).select(
                self.columns
            )
            writer = self._with_sink(self.transform(input_df).writeStream)
        writer = (
            writer.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with session_settings(self.spark, shuffle_settings | self.settings):
            return writer.start()

    def catch_up(self, inbox: str, **options) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(inbox, **options).awaitTermination()


class AppendingJob(StreamJob):
    """A job whose rows are final when emitted. Spark's file sink writes them exactly once."""

    result_schema: ClassVar[str]

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/result")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.result_schema).parquet(
            f"{self.folder}/result"
        )


class MergingJob(StreamJob):
    """A job that merges each micro-batch into its stored `table`.

    After a failure Spark replays the last batch with the same ID, which is skipped if `table` has
    already committed it. A job with additional tables must therefore write to `table` last.

    In append mode the tables are the job's only state. Spark then only tracks which CSV files are
    new, and `read_feed` reads each batch of them: every file is parsed with its own header, is
    checked for unclosed quotes, and needs no `line_no`.
    """

    table: StoredTable

    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Merge a micro-batch into the job's tables."""
        if self.output_mode == "complete":
            self.table.replace(batch_df, batch_name)
        else:
            self.table.add(batch_df, batch_name)

    def result(self) -> DataFrame:
        return self.table.read()

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._on_batch(lambda batch_df, batch_id: batch_df))

    def _from_csv(
        self, reader: DataStreamReader, inbox: str, **options
    ) -> DataStreamWriter:
        if self.output_mode != "append":
            return super()._from_csv(reader, inbox, **options)
        options.pop("headings", None)

        def read_csv_batch(files: DataFrame, batch_id: int) -> DataFrame:
            paths = [path_of_uri(uri) for (uri,) in files.collect()]
            csv_options = options | {"first_number": batch_id * _IDS_PER_BATCH + 1}
            input_df = read_feed(
                files.sparkSession, paths, self.feed, self.columns, **csv_options
            )
            return self.transform(input_df)

        new_files = reader.load(inbox, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "_metadata.file_path"
        )
        return new_files.writeStream.foreachBatch(self._on_batch(read_csv_batch))

    def _on_batch(self, load_batch: Callable[[DataFrame, int], DataFrame]):
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"batch-{batch_id}"
            if self.table.has(batch_name):
                # Spark commits a batch's state only if all of its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.store(load_batch(batch_df, batch_id), batch_name)

        return process_batch
