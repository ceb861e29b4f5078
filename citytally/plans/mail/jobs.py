"""Email contact job that reads CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.plans.mail.contacts import (
    ADDRESS_FIELDS,
    PAIR_KEYS,
    STAFF_DOMAIN,
    find_mutual_contacts,
)
from citytally.sources.csv_files import read_feed
from citytally.sources.feeds import MAIL_HEADERS


def list_reciprocal_pairs(
    spark: SparkSession,
    path: str,
    *,
    domain: str = STAFF_DOMAIN,
    multi_line: bool = True
) -> DataFrame:
    """List the pairs of staff who emailed each other, by display name."""
    mails = read_feed(spark, path, MAIL_HEADERS, ADDRESS_FIELDS, multi_line=multi_line)
    return find_mutual_contacts(mails, domain).select(
        F.lit("reciprocal").alias("relation"),
        *PAIR_KEYS,
        F.concat_ws(" : ", *PAIR_KEYS).alias("pair")
    )
