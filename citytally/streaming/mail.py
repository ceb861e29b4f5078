"""Detection of reciprocal staff pairs in a stream of mail headers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.mail.contacts import (
    ADDRESS_FIELDS,
    PAIR_KEYS,
    STAFF_DOMAIN,
    extract_staff_mails,
)
from citytally.sources.feeds import MAIL_HEADERS
from citytally.sources.stored_table import StoredTable
from citytally.streaming.base import LARGE_STATE_SETTINGS, MergingJob
from citytally.streaming.sightings import flag_first_occurrences


class ReciprocalPairs(MergingJob):
    """Appends each staff pair once, as soon as mail has been seen in both directions.

    The state holds one small row per pair with any mail. It is never evicted, because a reply
    may arrive arbitrarily late.
    """

    feed = MAIL_HEADERS
    fields = ADDRESS_FIELDS
    output_mode = "update"
    settings = LARGE_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, domain: str = STAFF_DOMAIN):
        super().__init__(spark, folder)
        self.domain = domain
        self.table = StoredTable(
            spark, f"{folder}/pairs", "name_a string, name_b string"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        mails = extract_staff_mails(df, self.domain)
        from_a = F.col("from_a")
        pairs = flag_first_occurrences(
            mails, PAIR_KEYS, first_from_a=from_a, first_from_b=~from_a
        )
        return pairs.dropna().filter("first_from_a or first_from_b").select(PAIR_KEYS)
