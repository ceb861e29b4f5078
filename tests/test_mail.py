import pytest

from citytally.plans.mail import contacts, network
from citytally.sources.feeds import MAIL_HEADERS
from tests.support import to_multiset, table

# All names and email addresses are synthetic.
EMAILS = [
    (
        "ann.lee@corp.example",
        "bob@corp.example;cy@corp.example;CY@corp.example;;x@else.example",
    ),
    ("ann.lee@corp.example", "cy@corp.example"),
    ("bob@corp.example", " ANN . lee@corp.example"),
    ("cy@corp.example", "cy@corp.example;ann.lee@CORP.example;ann.lee@corp.example "),
    ("x@else.example", "ann.lee@corp.example"),
    (None, "bob@corp.example"),
    ("bob@corp.example", None),
]


@pytest.fixture
def mails(spark):
    return table(spark, MAIL_HEADERS, "sender recipients", EMAILS)


def test_name_variants_resolve_to_one_contact(mails):
    assert contacts.find_mutual_contacts(mails).collect() == [("Ann Lee", "Bob")]


def test_deduplicates_recipients_within_email(mails):
    assert contacts.find_one_way_contacts(mails).collect() == [("Ann Lee", "Cy", 2)]


def test_directory_counts_every_occurrence_regardless_of_counterparty(mails):
    directory = {
        row[0]: row[1:] for row in contacts.build_address_directory(mails).collect()
    }
    assert directory["bob@corp.example"] == ("Bob", 2, 2)
    assert directory["cy@corp.example"] == ("Cy", 1, 3)
    assert len(directory) == 5


def test_domain_is_configurable(mails):
    directory_df = contacts.build_address_directory(mails, "else.example")
    assert directory_df.collect() == [("x@else.example", "X", 1, 1)]


def test_hub_selection_breaks_ties_by_name(mails):
    assert to_multiset(network.compute_distances_from_hub(mails)) == to_multiset(
        [("Ann Lee", 0), ("Bob", 1)]
    )
