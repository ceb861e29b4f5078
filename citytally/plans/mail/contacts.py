"""Staff contact metrics derived from email headers.

Staff are identified by email domain and keyed by display name. Addresses that map to the same
name are treated as one person, so emails between them count as self-addressed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.arrays import characters
from citytally.functions.names import display_name, in_domain
from citytally.functions.parsing import seconds_between
from citytally.operators.sequences import with_previous
from citytally.sources.scratch import checkpoint

STAFF_DOMAIN = "corp.example"
ADDRESS_FIELDS = ["sender", "recipients"]
PAIR_KEYS = ["name_a", "name_b"]


def _split_recipients() -> Column:
    return F.split("recipients", ";")


def compute_header_sizes(mails: DataFrame) -> DataFrame:
    """Count total and distinct recipients and sender characters for each email."""
    return mails.select(
        "line_no",
        F.array_size(_split_recipients()).alias("recipient_count"),
        F.array_size(F.array_distinct(_split_recipients())).alias(
            "distinct_recipients"
        ),
        F.length("sender").alias("sender_chars"),
        F.array_size(F.array_distinct(characters("sender"))).alias(
            "distinct_sender_chars"
        ),
    )


def build_address_directory(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Return each staff `address` with its `display_name` and `sent` and `received` counts."""
    # Put the sender at index 0 so senders and recipients are counted in a single pass.
    participants = F.concat(
        F.array("sender"), F.coalesce(_split_recipients(), F.array())
    )
    position = F.col("place")
    return (
        mails.select(F.posexplode(participants).alias("place", "address"))
        .filter(in_domain("address", domain))
        .groupBy("address")
        .agg(
            F.count_if(position == 0).alias("sent"),
            F.count_if(position > 0).alias("received"),
        )
        .withColumn("display_name", display_name("address", domain))
        .select("address", "display_name", "sent", "received")
    )


def extract_staff_mails(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Explode emails from staff into one row per distinct staff recipient, excluding the sender.

    Adds the sorted pair `name_a` < `name_b` and the flag `from_a`, which is true when `name_a` is
    the sender. Supports batch and streaming input.
    """
    addresses = F.filter(
        _split_recipients(), lambda address: in_domain(address, domain)
    )
    recipient_names = F.transform(
        addresses, lambda address: display_name(address, domain)
    )
    sender_name = F.col("writer")
    recipient_name = F.col("reader")
    return (
        mails.filter(in_domain("sender", domain))
        .withColumn("writer", display_name("sender", domain))
        .withColumn("reader", F.explode(F.array_distinct(recipient_names)))
        .filter(sender_name != recipient_name)
        .select(
            *mails.columns,
            F.least(sender_name, recipient_name).alias("name_a"),
            F.greatest(sender_name, recipient_name).alias("name_b"),
            (sender_name < recipient_name).alias("from_a"),
        )
    )


def _aggregate_mails_per_pair(mails: DataFrame, domain: str) -> DataFrame:
    """Count emails in each direction per pair, using one aggregation to avoid a self-join."""
    from_a = F.col("from_a")
    return (
        extract_staff_mails(mails, domain)
        .groupBy(PAIR_KEYS)
        .agg(F.count_if(from_a).alias("a_to_b"), F.count_if(~from_a).alias("b_to_a"))
    )


def find_mutual_contacts(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Return staff pairs (`name_a` < `name_b`) with emails in both directions."""
    return (
        _aggregate_mails_per_pair(mails, domain)
        .filter("a_to_b > 0 and b_to_a > 0")
        .select(PAIR_KEYS)
    )


def find_one_way_contacts(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Return the sender, recipient and email count for pairs with emails in only one direction."""
    from_a = F.col("a_to_b") > 0
    name_a = F.col("name_a")
    name_b = F.col("name_b")
    return (
        _aggregate_mails_per_pair(mails, domain)
        .filter("a_to_b = 0 or b_to_a = 0")
        .select(
            F.when(from_a, name_a).otherwise(name_b).alias("sender_name"),
            F.when(from_a, name_b).otherwise(name_a).alias("recipient_name"),
            F.greatest("a_to_b", "b_to_a").alias("mails"),
        )
    )


def compute_reply_times(mails: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Compute each person's reply count, distinct reply recipients, and mean and max reply time.

    An email is a reply if the previous email between the same pair went in the opposite direction.
    """
    order_by = ["sent_at", "line_no"]
    staff_mails = extract_staff_mails(
        mails.filter(F.col("sent_at").isNotNull()), domain
    )
    from_a = F.col("from_a")
    name_a = F.col("name_a")
    name_b = F.col("name_b")
    reply_seconds = seconds_between(F.col("previous.sent_at"), F.col("sent_at"))
    return (
        with_previous(
            checkpoint(staff_mails.select(*PAIR_KEYS, *order_by, from_a)),
            PAIR_KEYS,
            order_by,
            ["from_a"],
        )
        .filter(F.col("previous.from_a") != from_a)
        .groupBy(F.when(from_a, name_a).otherwise(name_b).alias("person"))
        .agg(
            F.count("*").alias("replies"),
            F.count_distinct(*PAIR_KEYS).alias("partners"),
            F.avg(reply_seconds).alias("mean_wait_seconds"),
            F.max(reply_seconds).alias("longest_wait_seconds"),
        )
    )
