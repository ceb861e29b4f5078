import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from citytally.session import session_settings
from citytally.sources import csv_files, replay, scratch, text_files
from citytally.sources.feeds import DOCK_EVENTS, PURCHASES
from citytally.sources.numbering import number_parquet_rows
from citytally.sources.parquet_files import write_sorted_table
from tests.support import to_multiset, write_csv_file

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"a,\"\\\n\r \t\0#é'\ufeff", "\r\n", '""']
    cells = ["".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(4000)]
    rows = [*zip(cells[::2], range(2000), cells[1::2]), (None, -1, "long\n" * 50_000)]
    schema = "first string, number int, last string"
    csv_files.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert to_multiset(
        csv_files.read_csv(spark, str(tmp_path / "out"), schema)
    ) == to_multiset(rows)


def test_read_feed_maps_columns_by_header_and_numbers_rows_in_file_order(
    spark, tmp_path
):
    header = "\ufeffevent,Remark (free.text),Time\r\n"
    (tmp_path / "a.csv").write_text(
        header + 'undock,"x\r\ny",2015-02-01 00:00:00-04\r\n'
    )
    longer_body = f"dock,{'z' * 99},2015-02-01 00:14:00+00\r\n,,junk\r\n"
    (tmp_path / "b.csv").write_text(header + longer_body)
    events = csv_files.read_feed(
        spark, str(tmp_path), DOCK_EVENTS, ["line_no", "event_time", "event_kind"]
    )
    assert sorted(events.collect()) == [
        (1, datetime(2015, 2, 1), "undock"),
        (2, datetime(2015, 2, 1, 0, 14), "dock"),
        (3, None, None),
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Customer ID\n1\n")
    with pytest.raises(ValueError, match="item_cost"):
        csv_files.read_feed(
            spark, str(tmp_path), PURCHASES, ["customer_id", "item_cost"]
        )
    with pytest.raises(ValueError, match="line_no"):
        csv_files.read_feed(
            spark, str(tmp_path), PURCHASES, ["line_no"], number_if_missing=False
        )


@pytest.mark.parametrize("multi_line", [True, False])
def test_read_feed_handles_different_column_order_across_files(
    spark, tmp_path, multi_line
):
    (tmp_path / "a.csv").write_text("Product ID,Item Cost\nP,1\n")
    (tmp_path / "b.csv").write_text("Item Cost,Product ID\n1,P\n")
    columns = ["product_id", "item_cost"]
    df = csv_files.read_feed(
        spark, str(tmp_path), PURCHASES, columns, multi_line=multi_line
    )
    assert df.collect() == [("P", "1"), ("P", "1")]


@pytest.mark.parametrize(("last_cell", "is_split"), [('a,"b"', True), ("a\nb", False)])
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_cell, is_split
):
    products = [*(f"P,{n}" for n in range(1000)), last_cell]
    path = write_csv_file(tmp_path / "large.csv", ["Product ID"], zip(products))
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        df = csv_files.read_feed(spark, path, PURCHASES, ["product_id"])
        assert (df.select(F.spark_partition_id()).distinct().count() > 1) == is_split
        numbered_df = csv_files.read_feed(
            spark, path, PURCHASES, ["line_no", "product_id"]
        )
    assert to_multiset(numbered_df) == to_multiset(enumerate(products, 1))


def test_positional_read_distinguishes_missing_from_empty_fields(spark, tmp_path):
    lines = [
        "h0,h1,h2,h3",
        "a,,x,",
        "b,",
        "c,,",
        'd,"1\n2",,4',
        '"e,e,e",2',
        "",
        "f,,y,4,5",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = csv_files.read_fields_by_position(
        spark, str(tmp_path), {"first": 0, "third": 2}
    )
    assert sorted(df.collect()) == [("a", "x"), ("c", ""), ("d", ""), ("f", "y")]


def test_report_file_is_globally_sorted_and_not_overwritten_by_default(spark, tmp_path):
    df = spark.range(500).select(
        (499 - F.col("id")).alias("n"), F.lit('a,"b"').alias("text")
    )
    report_file = tmp_path / "report.csv"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        written_df = csv_files.write_report_file(
            df, str(report_file), ["n"], ["N", "Text, quoted"]
        )
    expected = ['N,"Text, quoted"', *(f'{n},"a,""b"""' for n in range(500))]
    assert report_file.read_text().splitlines() == expected
    assert to_multiset(written_df) == to_multiset(df)
    with pytest.raises(FileExistsError):
        csv_files.write_report_file(df.limit(1), str(report_file), ["n"], ["N", "Text"])
    assert report_file.read_text().splitlines() == expected


@pytest.mark.parametrize("text", ["a\rb", "a\r\nb"])
def test_report_preserves_line_break_in_first_field(spark, tmp_path, text):
    df = spark.createDataFrame([(text, 1), ("c", 2)], ["text", "n"])
    assert to_multiset(
        csv_files.write_report(df, str(tmp_path / "out"), ["n"])
    ) == to_multiset(df)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "long one+%.txt": "".join(
            f" {n}\x1c" + ["\n", "\r\n", "\r"][n % 3] for n in range(2000)
        ),
        "short.txt": "a\n\n\xa0b",
        "empty.txt": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    with session_settings(spark, SMALL_PARTITIONS_CONF):
        lines = text_files.read_numbered_lines(spark, str(tmp_path))
    assert to_multiset(lines) == to_multiset(
        (name, index, line.decode().strip())
        for name, content in contents.items()
        for index, line in enumerate(content.encode().splitlines())
    )


def test_part_files_are_read_back_as_one_logical_file(spark, tmp_path):
    line_counts = {"hot.csv": 900, "_é/x=1 +%41": 3, "": 2}
    rows = [
        (name, n, f"line {n}")
        for name, count in line_counts.items()
        for n in range(count)
    ]
    lines = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), ["f", "n", "text"]
    )
    output_dir = tmp_path / "files"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        text_files.write_named_files(
            lines, str(output_dir), name="f", order="n", text="text"
        )
    assert len(list(output_dir.glob("*hot.csv*/part-*"))) > 1
    assert to_multiset(
        text_files.read_numbered_lines(spark, str(output_dir))
    ) == to_multiset(rows)


def test_text_round_trip_preserves_lines(spark, tmp_path):
    texts = ["a", "a\n", "a\n\n", "\n", "a\r", "\nb", "a\r\nb\r\n", "", None]
    output_dir = str(tmp_path / "texts")
    text_files.write_texts(
        spark.createDataFrame(zip(texts), "text string"), "text", output_dir
    )
    lines = [
        (line.decode(),)
        for text in texts
        for line in (text or "").encode().splitlines()
    ]
    assert to_multiset(text_files.read_lines(spark, output_dir)) == to_multiset(lines)


def test_leading_bom_character_is_preserved_on_every_line(spark, tmp_path):
    rows = [(name, n, f"\ufeff{n}") for name in "abc" for n in range(30)]
    lines = spark.createDataFrame(rows, ["f", "n", "text"])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        text_files.write_named_files(
            lines, f"{tmp_path}/named", name="f", order="n", text="text"
        )
    text_files.write_texts(lines, "text", f"{tmp_path}/plain")
    assert to_multiset(
        text_files.read_numbered_lines(spark, f"{tmp_path}/named")
    ) == to_multiset(rows)
    assert to_multiset(
        text_files.read_lines(spark, f"{tmp_path}/plain")
    ) == to_multiset(lines.select("text"))


@pytest.mark.parametrize("write", [csv_files.write_report, csv_files.write_report_file])
def test_report_is_replaced_only_after_successful_write(spark, tmp_path, write):
    def overwrite_report(expression):
        df = spark.range(1).selectExpr(f"{expression} AS n")
        write(df, f"{tmp_path}/report", ["n"], ["N"], overwrite=True)

    def read_records(name):
        return [
            row.asDict()
            for row in spark.read.csv(f"{tmp_path}/{name}", header=True).collect()
        ]

    overwrite_report("1")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        overwrite_report("1 div id")
    assert read_records("report") == [{"N": "1"}]
    overwrite_report("2")
    assert read_records("report") == [{"N": "2"}]
    assert read_records("report.replaced-*") == [{"N": "1"}]


def test_table_is_globally_sorted_in_file_name_order(spark, tmp_path):
    df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("n"))
    written_df = write_sorted_table(df, str(tmp_path / "sorted"), ["n"], files=3)
    files = sorted((tmp_path / "sorted").glob("part-*"))
    assert len(files) == 3
    values = [n for file in files for (n,) in spark.read.parquet(str(file)).collect()]
    assert values == list(range(1000))
    assert to_multiset(
        number_parquet_rows(written_df, "place", start=0)
    ) == to_multiset(zip(values, values))


def test_batches_contain_each_row_exactly_once(spark):
    numbers = [-(2**63), -5, 0, 0, 7, 2**63 - 1]
    batches = replay.split_into_batches(spark.createDataFrame(zip(numbers), "n long"))
    assert [
        n for _, batch_df in batches for (n,) in sorted(batch_df.collect())
    ] == numbers


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert tmp_path in Path(scratch.make_scratch_path(spark, "rows")).parents


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_reports_row_count_size_and_metrics(spark):
    df = spark.createDataFrame([("x" * 1000, 2), (None, 3)], "text string, n int")
    checkpoint = scratch.checkpoint_with_metrics(df, total=F.sum("n"))
    assert (checkpoint.row_count, checkpoint.figures) == (2, {"total": 5})
    assert 1000 < checkpoint.size_bytes < 1100
    assert to_multiset(checkpoint.rows) == to_multiset(df)
