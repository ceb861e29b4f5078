"""Read WARC files of any size in parallel, without an index.

A task that starts mid-file cannot distinguish a real record from one embedded in an archived page.
Each task therefore reports only candidate offsets, each linked to the offset of its successor.
The real records are those reachable from the start of the file. Pointer jumping finds them in a
logarithmic number of steps, first within each split and then across splits.

Executors open the files through Arrow, so they must be on a shared mount, HDFS, S3, GCS or Azure.
"""

from contextlib import closing, suppress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from citytally.llm.tasks import Batches, map_batches, stored
from citytally.llm.warc_format import InvalidRecordError, ArchiveSplit, parse_record
from citytally.operators.joins import lookup_join
from citytally.session import estimate_partition_count

_CANDIDATE_SCHEMA = "file string, offset long, successor long, exit long"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 8 * 2**20


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each candidate's chain to the first offset that is not a candidate in this split."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def find_candidates(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Scan (`file`, `start`) splits for each candidate's `offset`, `successor` and `exit`."""

    def scan_splits(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            offset_pairs = []
            with closing(
                ArchiveSplit(row["file"], row["start"], row["start"] + split_bytes)
            ) as split:
                for offset in split.candidates():
                    with suppress(InvalidRecordError):
                        offset_pairs.append((offset, split.successor(offset)))
            if offset_pairs:
                offsets, successors = map(np.array, zip(*offset_pairs))
                columns = [[row["file"]] * len(offset_pairs), offsets, successors]
                columns.append(_find_exit_offsets(offsets, successors))
                yield pa.record_batch(columns, ["file", "offset", "successor", "exit"])

    return map_batches(splits, scan_splits, _CANDIDATE_SCHEMA)


def _entries(
    files: DataFrame, candidates: DataFrame, max_splits_per_file: int
) -> DataFrame:
    """Return the first `offset` in each split that is reachable from the start of its `file`."""
    join_keys = ["file", "offset"]
    reached = files.select("file", F.lit(0).cast("long").alias("offset"))
    targets = reached.union(candidates.select("file", "exit")).distinct()
    jumps = candidates.join(targets, join_keys, "left_semi").select(*join_keys, "exit")
    for _ in range((max_splits_per_file - 1).bit_length()):
        # Extend the reached offsets by one jump, then double the jump length.
        jumps = stored(jumps, "jumps")
        next_offsets = reached.join(jumps, join_keys).select("file", "exit")
        reached = stored(reached.union(next_offsets), "reached")
        doubled_jumps = jumps.join(
            jumps.toDF("file", "exit", "next_exit"), ["file", "exit"]
        )
        jumps = doubled_jumps.select(*join_keys, F.col("next_exit").alias("exit"))
    return reached


def _read_split(file: str, offset: int, stop: int) -> Batches:
    rows, buffered_bytes = [], 0
    with closing(ArchiveSplit(file, offset, stop)) as split:
        while offset < split.stop:
            try:
                record, next_offset = split.record(offset)
                fields, payload = parse_record(record)
            except InvalidRecordError as error:
                raise ValueError(
                    f"{file} is damaged at byte {offset}: {error}"
                ) from error
            rows.append(
                {"file": file, "offset": offset, "fields": fields, "payload": payload}
            )
            offset, buffered_bytes = next_offset, buffered_bytes + len(record)
            if buffered_bytes >= _BATCH_BYTES or offset >= split.stop:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0


def read_archives(
    spark: SparkSession, path: str, *, split_bytes: int = 4 * 2**20
) -> DataFrame:
    """Read every record in the `.warc` and `.warc.gz` files under `path` exactly once.

    Each row contains `file`, `offset`, `fields` (a map of headers keyed by lowercase name) and
    `payload`. The result is empty if there are no files or only empty ones. A corrupt or truncated
    file fails the job with its name and the offset, rather than silently dropping later records.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = stored(
        listing.select(F.col("_metadata.file_path").alias("file"), "length"), "archives"
    )
    total_bytes, max_file_bytes = files.agg(F.sum("length"), F.max("length")).first()
    partition_count = estimate_partition_count(spark, total_bytes or 0)
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where("length > 0").select(
        "file", F.explode(start_offsets).alias("start")
    )
    candidates = stored(
        find_candidates(splits.repartition(partition_count), split_bytes), "candidates"
    )
    entry_offsets = _entries(
        files, candidates, -(-(max_file_bytes or 1) // split_bytes)
    )

    def read_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            stop = (row["offset"] // split_bytes + 1) * split_bytes
            yield from _read_split(row["file"], row["offset"], stop)

    return map_batches(
        entry_offsets.repartition(partition_count),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA).simpleString(),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the record it references, or with null if that is missing."""
    fields = F.col("fields")
    is_revisit = fields["warc-type"].eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn(
        "original", fields["warc-refers-to"]
    )
    originals = (
        records.where(~is_revisit)
        .select(fields["warc-record-id"].alias("original"), "payload")
        .join(revisits.select("original").distinct(), "original", "left_semi")
        .dropDuplicates(["original"])
    )
    resolved = lookup_join(revisits.drop("payload"), originals, ["original"], "left")
    return records.where(~is_revisit).unionByName(resolved.drop("original"))
