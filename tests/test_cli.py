import argparse
import inspect

import pytest

from citytally.cli import build_parser, main
from citytally.session import configure_shuffle_partitions
from citytally.sources.feeds import (
    BUSINESS_BLURBS,
    COMPLAINTS,
    PURCHASES,
    STREET_SEGMENTS,
)
from tests.support import write_csv_file


def get_subcommands():
    actions = build_parser()._actions
    return next(a.choices for a in actions if isinstance(a, argparse._SubParsersAction))


def read_output_lines(output_dir):
    return "".join(
        part.read_text() for part in sorted(output_dir.glob("part-*"))
    ).splitlines()


@pytest.mark.parametrize("name", get_subcommands())
def test_command_arguments_match_job_signature(name):
    command = get_subcommands()[name]
    groups = [group for group in command._action_groups if group.title != "rules"]
    arguments = {action.dest for group in groups for action in group._group_actions}
    options = dict.fromkeys(arguments - {"help", "save", "save_as"})
    inspect.signature(command.get_default("job")).bind("spark", **options)
    assert command.format_help()


@pytest.mark.parametrize(
    ("options", "line"),
    [([], "1,3,0,0,0,0,-0.6"), (["--legacy", "--years", "2015", "2016"], "1,2,0,-2.0")],
)
def test_parking_rules_are_configurable(spark, tmp_path, options, line):
    headers = ["Issue Date", "Street Name", "House Number", "Violation County"]
    write_csv_file(
        tmp_path / "in" / "a.csv", headers, [("1/1/2015", "Elm", "3", "NY")] * 3
    )
    segment = (1, "ELM", "ELM", 1, 1, 9, 2, 8)
    segments_path = write_csv_file(
        tmp_path / "segments.csv", STREET_SEGMENTS.types, [segment]
    )
    main(
        [
            "parking-trends",
            str(tmp_path / "in"),
            segments_path,
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert read_output_lines(tmp_path / "out") == [line]


def test_result_is_printed_or_saved(spark, tmp_path, capsys):
    (tmp_path / "book.txt").write_text("Ant, ant")
    main(["text-stats", str(tmp_path / "book.txt")])
    assert "word_count" in capsys.readouterr().out
    output_dir = tmp_path / "out"
    main(
        [
            "word-count",
            str(tmp_path / "book.txt"),
            "--tokenizer",
            "regex",
            "--save",
            str(output_dir),
        ]
    )
    assert read_output_lines(output_dir) == ["word,occurrences", "ant,2"]


def test_query_runs_by_name(spark, data_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "query",
            "first_purchases",
            data_dir,
            "--save",
            output_dir,
            "--save-as",
            "parquet",
        ]
    )
    assert spark.read.parquet(output_dir).count() == 10


def test_stream_runs_by_name_and_resolves_columns_by_header(spark, tmp_path):
    headers = ["Item Cost", "Product ID", "Customer ID"]
    write_csv_file(tmp_path / "in" / "a.csv", headers, [("1.50", "P", 7)])
    path_args = [f"{tmp_path}/in", f"{tmp_path}/job", "--save", f"{tmp_path}/out"]
    main(["stream", "sales-summary", *path_args, "--file-format", "csv"])
    assert read_output_lines(tmp_path / "out")[1:] == ["P,1,1.50"]


def test_array_columns_are_saved_to_csv_as_json(spark, tmp_path):
    blurbs_df = spark.createDataFrame([(1, "red fox", "red")], BUSINESS_BLURBS.schema)
    blurbs_df.write.parquet(f"{tmp_path}/business_blurbs.parquet")
    main(["query", "word_difference", str(tmp_path), "--save", f"{tmp_path}/out"])
    assert read_output_lines(tmp_path / "out")[1:] == ['1,"[""fox""]"']


def test_stream_scoring_uses_model_saved_by_training_command(spark, tmp_path):
    rows = [(20, 9, "young"), (60, 9, "old")] * 20
    people_path = write_csv_file(
        tmp_path / "people.csv", ["age", "education-num", "category"], rows
    )
    model_args = ["--model-path", f"{tmp_path}/tree"]
    main(["census-tree", people_path, *model_args])
    write_csv_file(
        tmp_path / "in" / "a.csv", ["person_id", "age", "education-num"], [(7, 70, 1)]
    )
    path_args = [f"{tmp_path}/in", f"{tmp_path}/job", "--save", f"{tmp_path}/out"]
    main(["stream", "census-scoring", *path_args, *model_args, "--file-format", "csv"])
    assert read_output_lines(tmp_path / "out")[1:] == ["7,true,old"]


def test_merges_complaint_exports_and_loads_purchases(spark, tmp_path):
    for line_no in (2, 1):
        row = (line_no, *[""] * 7, f"Firm {line_no}", 100)
        write_csv_file(
            tmp_path / "in" / f"export [{3 - line_no}].csv", COMPLAINTS.types, [row]
        )
    main(
        [
            "complaints-merge",
            f"{tmp_path}/in",
            f"{tmp_path}/store",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert read_output_lines(tmp_path / "out")[1:] == ["2,,,,,,,,Firm 2,100"]

    row = (1, 7, "T", "2018/02/28", "P", "1.5")
    purchases_path = write_csv_file(tmp_path / "purchases.csv", PURCHASES.types, [row])
    main(
        [
            "sales-load",
            purchases_path,
            f"{tmp_path}/sales",
            "--save",
            f"{tmp_path}/typed",
        ]
    )
    assert read_output_lines(tmp_path / "typed")[1:] == ["1,7,P,2018-02-28,1.50"]


@pytest.mark.parametrize(
    ("chosen", "input_bytes", "expected"),
    [
        (None, 2**30, None),
        (None, 2**40, "8192"),
        (None, 2**50, "100000"),
        ("64", 2**40, None),
    ],
)
def test_shuffle_partitions_scale_with_input_unless_overridden(
    spark, chosen, input_bytes, expected
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    if chosen:
        session.conf.set("spark.sql.shuffle.partitions", chosen)
    configure_shuffle_partitions(session, input_bytes)
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    assert session.conf.get(conf_key, None) == expected
