import gzip
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from citytally.llm.warc_format import format_record
from citytally.llm.warc_reader import find_candidates, read_archives, resolve_revisits
from citytally.llm.warc_writer import write_archives
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    return format_record({"WARC-Type": "resource"}, block, compressed=False)


def stored_member(content: bytes) -> bytes:
    """Return an uncompressed gzip member, so the content bytes appear verbatim."""
    return gzip.compress(content, compresslevel=0)


@pytest.mark.parametrize("compressed", [True, False])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, compressed
):
    # Synthetic malicious input: a URL that attempts CRLF header injection.
    url = "http://example.org/a\r\nContent-Length: 0"
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(16), 50_000),
        record(b"quoted").decode(),
    ]
    responses = [(100 + i, url, html) for i, html in enumerate(htmls)]
    responses += [
        (1, None, "é" * 50),
        (1, None, "é" * 50),
        (2, "", "x" * 99),
        (3, "", "x" * 99),
    ]
    revisits = [
        (None, url, "é" * 50),
        *((page_id, url, "é" * 50) for page_id in range(10, 40)),
    ]
    pages = spark.createDataFrame(revisits + responses, PAGES_SCHEMA).withColumn(
        "digest", F.lit(0)
    )
    output_dir = str(tmp_path / "crawl 100%")
    assert (
        write_archives(pages.repartition(3), output_dir, compressed=compressed)
        == pages.count()
    )

    records = read_archives(spark, output_dir, split_bytes=100_000)
    fields = F.col("fields")
    assert records.filter(
        (fields["warc-type"] == "revisit") & (F.length("payload") > 0)
    ).isEmpty()
    actual = resolve_revisits(records).select(
        fields["page-id"].cast("long"), fields["refers-to-page-id"], "payload"
    )
    assert to_multiset(actual) == to_multiset(
        [(page_id, None, (html or "").encode()) for page_id, _, html in responses]
        + [(page_id, "1", html.encode()) for page_id, _, html in revisits]
    )


@pytest.mark.parametrize(
    "name, wrap", [("a.warc", bytes), ("a.warc.gz", stored_member)]
)
def test_nested_archives_yield_candidates_but_not_records(spark, tmp_path, name, wrap):
    inner = b"".join(wrap(record(b"inner %d" % i)) for i in range(25))
    # The second block ends with its enclosing record, so its false-positive chain joins the real one.
    blocks = [
        inner,
        record(b"joins")[:-4],
        b"",
        b"WARC/1.0\r\n\x1f\x8b\x08",
        inner,
        b"last",
    ]
    path = tmp_path / name
    path.write_bytes(b"".join(wrap(record(block)) for block in blocks))

    single_split = spark.createDataFrame(
        [(path.as_uri(), 0)], "file string, start long"
    )
    assert find_candidates(single_split, 10**6).count() >= len(blocks) + 50
    records = read_archives(spark, str(tmp_path), split_bytes=397).orderBy("offset")
    assert [row.payload for row in records.collect()] == blocks


def test_reads_third_party_records_across_any_split_boundary(spark, tmp_path):
    raw_record = (
        b"WARC/1.0\r\ncontent-length:2\r\nX-Note: folded\r\n\tline\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(raw_record * 64)
    (tmp_path / "empty.warc").touch()
    rows = read_archives(
        spark, str(tmp_path), split_bytes=len(raw_record) + 1
    ).collect()
    assert sorted(row.offset for row in rows) == [
        len(raw_record) * n for n in range(64)
    ]
    assert {(row.payload, row.fields["x-note"]) for row in rows} == {
        (b"ok", "folded line")
    }


@pytest.mark.parametrize("tail", [record(b"cut off")[:-9], b"junk" + record(b"after")])
def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path, tail):
    (tmp_path / "a.warc").write_bytes(record(b"fine") + tail)
    with pytest.raises(
        PythonException, match=f"damaged at byte {len(record(b'fine'))}"
    ):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive_and_existing_output_dir_raises(
    spark, tmp_path
):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    output_dir = str(tmp_path / "crawl")
    assert write_archives(pages, output_dir) == 0
    assert read_archives(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)
