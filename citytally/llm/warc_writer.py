"""Write pages as WARC files, deduplicating payloads with revisit records."""

from datetime import datetime, timezone
from itertools import chain
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.tasks import Batches, map_batches, stored, sanitize_text
from citytally.llm.warc_format import format_record, locate
from citytally.sources.filesystem import FileSystemClient

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _record_id(page_id: object, digest: str) -> str:
    """Build a deterministic ID so that a revisit can reference its response without a lookup."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _format_page_record(page: dict, warc_date: str, compressed: bool) -> bytes:
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
        "Payload-Length": len(page["payload"]),
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not is_revisit:
        return format_record(fields, http_header + page["payload"], compressed)
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(page["refers_to"], page["digest"])
    fields["Refers-To-Page-ID"] = page["refers_to"]
    return format_record(fields, http_header, compressed)


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, grouping by digest rather than payload and joining back only duplicates."""
    duplicate_digests = (
        pages.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original"))
    joined = pages.join(
        stored(duplicate_digests, "repeated-payloads"), "digest", "left"
    )
    return joined.select(*pages.columns, refers_to.alias("refers_to"))


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    id_column: str = "page_id",
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page to a new directory and return the record count.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among pages sharing a payload
    of at least `min_revisit_bytes`, those with the smallest ID become response records and the rest
    become revisits. The custom fields `Page-ID`, `Payload-Length` and `Refers-To-Page-ID` let
    readers avoid a join. A null ID is omitted and never referenced; a null or empty URL is written
    as `about:blank`. Other columns are ignored.

    Each non-empty partition writes one temporary file and renames it on completion. A retried task
    overwrites the file with the same records. `_SUCCESS` marks the directory as complete.
    """
    fs_client = FileSystemClient(pages.sparkSession)
    fs_client.create_folder(output_dir)
    uri = fs_client.uri(output_dir)
    suffix = ".warc.gz" if compressed else ".warc"
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        filesystem, path = locate(uri)
        temp_path = f"{path}/_{uuid4().hex}"
        records_written = 0
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as file:
            for page in chain([first_row], rows):
                file.write(_format_page_record(page, warc_date, compressed))
                records_written += 1
        filesystem.move(
            temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}{suffix}"
        )
        yield pa.record_batch({"records": [records_written]})

    payloads = pages.select(
        F.col(id_column).alias("id"),
        sanitize_text(url).alias("url"),
        F.coalesce(html, F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    counts_per_file = map_batches(
        _with_revisit_references(payloads, min_revisit_bytes),
        write_partition,
        "records long",
    )
    record_count = counts_per_file.agg(F.sum("records")).first()[0]
    fs_client.create_marker(f"{output_dir}/_SUCCESS")
    return record_count or 0
