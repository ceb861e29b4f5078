"""Test CSV line endings, quoting and headers. The malformed files are synthetic."""

import pytest

from citytally.sources import csv_files
from citytally.sources.feeds import PURCHASES
from tests.support import to_multiset

COLUMNS = ["product_id", "item_cost"]


def read(spark, input_dir, *contents, columns=COLUMNS, **options):
    for index, content in enumerate(contents):
        (input_dir / f"{index} [é+%].csv").write_bytes(content.encode())
    return csv_files.read_feed(spark, str(input_dir), PURCHASES, columns, **options)


@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("cell", "multi_line"), [("x", False), ("x", True), ("x\r\ny\nz", True)]
)
def test_reads_mixed_lf_and_crlf_line_endings(
    spark, tmp_path, header_end, cell, multi_line
):
    body = f'A,1.00\nB,2.00\r\n\r\n"{cell}","4.00"\r\nshort\r\nempty,\r\n\nlast,8'
    df = read(
        spark,
        tmp_path,
        f"Product ID,Item Cost{header_end}{body}",
        multi_line=multi_line,
    )
    expected = [("A", "1.00"), ("B", "2.00"), (cell, "4.00"), ("last", "8")]
    assert to_multiset(df) == to_multiset([*expected, ("short", None), ("empty", None)])
    positional_df = csv_files.read_fields_by_position(
        spark, str(tmp_path), {"product": 0, "cost": 1}
    )
    assert to_multiset(positional_df) == to_multiset([*expected, ("empty", "")])


def test_quoted_field_preserves_trailing_carriage_return(spark, tmp_path):
    df = read(spark, tmp_path, 'Product ID,Item Cost\n"A\r","1\r"\n"b\rc",2\n')
    assert to_multiset(df) == to_multiset([("A\r", "1\r"), ("b\rc", "2")])


@pytest.mark.parametrize("multi_line", [True, False])
def test_unclosed_quote_raises_instead_of_dropping_rows(spark, tmp_path, multi_line):
    content = 'Product ID,Item Cost\n"A,1\n' + "B,2\n" * 1000
    with pytest.raises(ValueError, match="unclosed quote"):
        read(spark, tmp_path, content, multi_line=multi_line)


def test_two_unclosed_quotes_are_not_parsed_as_one_field(spark, tmp_path):
    with pytest.raises(Exception, match="Unescaped quote"):
        read(spark, tmp_path, 'Product ID,Item Cost\n"A,1\nB,2\n"C,3\nD,4\n').collect()


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    df = read(spark, tmp_path, 'Product ID,Item Cost\n5" nail,1\nB,2\n')
    assert to_multiset(df) == to_multiset([('5" nail', "1"), ("B", "2")])


def test_reads_mixed_layouts_with_global_line_numbers(spark, tmp_path):
    contents = [
        "Item Cost,Note,Product ID\n1,x,A\n",
        'Product ID,Item Cost\n"B\nb",2\n',
        "",
    ]
    contents += [
        "\nProduct ID,Item Cost\r\nC,3\r\n",
        "line_no,item_cost,product_id\n77,4,D\n",
    ]
    df = read(spark, tmp_path, *contents, columns=["line_no", *COLUMNS])
    assert to_multiset(df) == to_multiset(
        [(1, "A", "1"), (2, "B\nb", "2"), (3, "C", "3"), (77, "D", "4")]
    )


def test_empty_file_has_no_rows(spark, tmp_path):
    assert read(spark, tmp_path, "").collect() == []
