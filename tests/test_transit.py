from datetime import datetime

import pytest

from citytally.plans.transit import jobs, status
from citytally.sources.feeds import SERVICE_UPDATES
from tests.support import to_multiset, table


@pytest.fixture
def status_file(tmp_path):
    lines = [
        "B,A : Delays",
        "A,A, C : Minor Delays : ask staff",
        "D : delays",
        "Delays",
    ]
    (tmp_path / "status.txt").write_text("\n".join(lines))
    return str(tmp_path / "status.txt")


def test_delayed_line_counts_include_duplicate_mentions(spark, status_file):
    expected = [("A", 3, 6), ("B", 1, 6), (" C", 1, 6), ("Delays", 1, 6)]
    assert to_multiset(jobs.list_delayed_lines(spark, status_file)) == to_multiset(
        expected
    )


def test_expanded_updates_preserve_input_order(spark, status_file):
    assert [
        row.update_text
        for row in jobs.expand_status_lines(spark, status_file).collect()
    ] == [
        "B : Delays",
        "A : Delays",
        "A : Minor Delays",
        "A : Minor Delays",
        " C : Minor Delays",
        "D : delays",
    ]


def test_delay_period_ends_at_next_non_delay_update(spark):
    times = [datetime(2018, 5, 1, hour) for hour in range(4)]
    rows = [
        (times[1], "A,A : Delays"),
        (times[2], "A : Suspended"),
        (times[3], "A : Delays"),
    ]
    rows += [(times[0], "A : Minor Delays"), (None, "A : Good Service")]
    updates = table(spark, SERVICE_UPDATES, "scraped_at status_text", rows)
    expected = [("A", 4, times[0], times[2], 2), ("A", 3, times[3], None, 1)]
    assert to_multiset(status.find_delay_periods(updates)) == to_multiset(expected)
