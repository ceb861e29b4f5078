import pytest

from citytally.plans.complaints import jobs, report
from citytally.sources.feeds import COMPLAINTS
from tests.support import (
    SimulatedCrash,
    to_multiset,
    interrupted_commit,
    table,
    write_csv_file,
)

HEADERS = [
    "Date received",
    "Product",
    "Kind",
    "Issue",
    "Detail",
    "Story",
    "Response",
    "Company",
]
MULTILINE_NARRATIVE = 'First line,\n2019-01-01,Loan,"second" line\\'


@pytest.fixture
def export(tmp_path):
    rows = [
        ("2019-1-5", ["Card, Gift", "card, gift"][n % 2], f"Firm {n}") for n in range(8)
    ]
    rows += [("2018-12-31", "Bond", ""), ("2019-02-30", "Bond", "Firm 1")]
    records = [
        (day, product, "", "", "", MULTILINE_NARRATIVE, "", company)
        for day, product, company in rows
    ]
    return write_csv_file(
        tmp_path / "export.csv", HEADERS, [*records, ("2019-01-05", "Short")]
    )


def test_standard_report_rounds_half_to_even(spark, export, tmp_path):
    jobs.write_complaints_report(spark, export, str(tmp_path / "report.csv"))
    lines = (tmp_path / "report.csv").read_text().splitlines()
    assert lines == [",".join(jobs.REPORT_HEADERS), '"card, gift",2019,8,8,12']


def test_positional_report_keeps_blanks_and_rounds_half_up(spark, export, tmp_path):
    jobs.write_positional_report(spark, export, str(tmp_path / "out"))
    (part,) = (tmp_path / "out").glob("part-*")
    assert part.read_text().splitlines()[1:] == [
        "BOND,2018,1,1,100",
        '"CARD, GIFT",2019,8,8,13',
    ]


def test_tied_companies_rank_by_name_and_shares_use_overall_total(spark):
    rows = [("2019-01-01", "P", company) for company in "ddbca"]
    complaints_df = table(spark, COMPLAINTS, "date_received product company", rows)
    top_df = report.get_top_companies(complaints_df).select("place", "company", "share")
    assert sorted(top_df.collect()) == [(1, "d", 0.4), (2, "a", 0.2), (3, "b", 0.2)]


def test_upsert_keeps_entire_latest_record_despite_reordering_replays_and_failures(
    spark, tmp_path
):
    def merge(export_name, *rows):
        export_df = table(
            spark, COMPLAINTS, "line_no complaint_id public_response", rows
        )
        store.merge(export_df, export_name)

    def read_latest():
        return to_multiset(
            store.latest.read().select("line_no", "complaint_id", "public_response")
        )

    store = jobs.ComplaintStore(spark, str(tmp_path))
    newer = [(5, 100, None)]
    older = [(1, 100, "old"), (2, 200, "only"), (3, None, "no id")]
    merge("newer", *newer)
    with interrupted_commit(nth=2), pytest.raises(SimulatedCrash):
        merge("older", *older)
    assert read_latest() == to_multiset(newer)
    merge("older", *older)
    merge("older", *older)
    assert read_latest() == to_multiset([*newer, (2, 200, "only")])
    assert store.quarantine.read().select("line_no").collect() == [(3,)]
