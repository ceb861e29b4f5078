"""Mail report queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.mail import contacts, jobs, network
from citytally.sources import replay
from citytally.sources.feeds import MAIL_HEADERS


def reciprocal_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the mail job end to end and return the pairs of staff who emailed each other."""
    input_path = replay.stage_csv_files(
        spark, sf_dir, MAIL_HEADERS, contacts.ADDRESS_FIELDS
    )
    return jobs.list_reciprocal_pairs(spark, input_path)


def directed_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pairs of staff with mail in only one direction."""
    return contacts.find_one_way_contacts(MAIL_HEADERS.read(spark, sf_dir))


def email_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every staff address in the mail headers with its display name."""
    return contacts.build_address_directory(MAIL_HEADERS.read(spark, sf_dir))


def social_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the triangles in the mutual contact graph."""
    return network.trios(MAIL_HEADERS.read(spark, sf_dir))


def mail_circles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's connected component in the mutual contact graph."""
    return network.find_contact_components(MAIL_HEADERS.read(spark, sf_dir))


def mail_hops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hop distances from the highest-degree node in the mutual contact graph."""
    return network.compute_distances_from_hub(MAIL_HEADERS.read(spark, sf_dir))


def element_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total and distinct counts of recipients and sender characters for each message."""
    return contacts.compute_header_sizes(MAIL_HEADERS.read(spark, sf_dir))


def mail_reply_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each person's reply count, number of contacts replied to and response times."""
    return contacts.compute_reply_times(MAIL_HEADERS.read(spark, sf_dir))
