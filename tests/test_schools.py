import pytest

from citytally.plans.schools.jobs import mean_math_scores
from tests.support import to_multiset, write_csv_file


def make_school_row(dbn, boro, bus, subway, students, num_fields=58):
    fields = {
        0: dbn,
        1: 'The "Upper" School',
        2: boro,
        10: bus,
        11: subway,
        17: students,
    }
    return [fields.get(position, "") for position in range(num_fields)]


@pytest.mark.parametrize(
    ("by", "expected"),
    [
        ("borough", [("North", 4, 400), ("", 0, None)]),
        ("bus", [("B1", 18, 511), ("N/A", 10, 600)]),
        ("subway", [("A, C to Sq", 10, 600), ("", 10, 600)]),
    ],
)
def test_means_are_weighted_and_truncated(spark, tmp_path, by, expected):
    header = make_school_row("a", "Header", "B1", "X", "900")
    first_rows = [
        make_school_row("a", "North", "B1, B1", "N/A", "501"),
        make_school_row("a", "Wide", "", "", "900", 59),
    ]
    second_rows = [
        make_school_row("b", "Small", "B1, N/A", "A, C to Sq ; ", "500"),
        make_school_row("c", "", "N/A", "N/A", "900"),
    ]
    write_csv_file(tmp_path / "directory" / "1.csv", header, first_rows)
    malformed_file = tmp_path / "directory" / "2.csv"
    write_csv_file(malformed_file, header, second_rows)
    # Insert a synthetic line with an unclosed quote; subsequent lines must still be parsed.
    malformed_file.write_text(
        malformed_file.read_text().replace("\n", '\na,"cut off\n', 1)
    )
    results_path = write_csv_file(
        tmp_path / "results.csv",
        ["DBN", "Num of SAT Test Takers", "SAT Math Avg. Score"],
        [
            ("a", 1, 400),
            ("a", 3, 401),
            ("a", "s", "s"),
            ("b", 10, 600),
            ("c", 0, 700),
            ("z", 1, 1),
        ],
    )
    means = mean_math_scores(spark, str(tmp_path / "directory"), results_path, by=by)
    assert to_multiset(means) == to_multiset(expected)
