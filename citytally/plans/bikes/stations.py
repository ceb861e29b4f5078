"""Trip metrics per station and station pair. Stations are keyed by exact name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import recode
from citytally.operators.pagerank import page_rank
from citytally.operators.ranking import get_top_n_per_key

START_STATION_COL = "start_station_name"
END = "end_station_name"
STATION_FIELDS = [START_STATION_COL, END]
PICKUP_FIELDS = [START_STATION_COL, "usertype", "gender"]

# Gender codes used in the trip feed.
GENDER_LABELS = {0: "Unknown", 1: "Male", 2: "Female"}


def _filter_trips_with_station_names(trips: DataFrame) -> DataFrame:
    return trips.filter((F.col(START_STATION_COL) != "") & (F.col(END) != ""))


def count_trips_per_station(trips: DataFrame) -> DataFrame:
    """Count the trips that start or end at each station. Round trips count twice."""
    return (
        trips.select(F.explode(F.array(START_STATION_COL, END)).alias("station"))
        .filter(F.col("station") != "")
        .groupBy("station")
        .agg(F.count("*").alias("trips"))
    )


def find_stations_above_threshold(trips: DataFrame, threshold: int = 1000) -> DataFrame:
    """Return stations whose combined departures and arrivals exceed `threshold`."""
    return count_trips_per_station(trips).filter(F.col("trips") > threshold)


def count_trips_per_station_pair(trips: DataFrame) -> DataFrame:
    """Count trips per station pair, ignoring direction (`station_a` <= `station_b`)."""
    return (
        _filter_trips_with_station_names(trips)
        .groupBy(
            F.least(START_STATION_COL, END).alias("station_a"),
            F.greatest(START_STATION_COL, END).alias("station_b"),
        )
        .agg(F.count("*").alias("trips"))
    )


def get_top_start_station_per_gender(
    trips: DataFrame, usertype: str = "Subscriber"
) -> DataFrame:
    """Return the most used start station per gender for `usertype`, breaking ties by name."""
    pickup_counts = (
        trips.filter((F.col("usertype") == usertype) & (F.col(START_STATION_COL) != ""))
        .filter(F.col("gender").isin(list(GENDER_LABELS)))
        .groupBy("gender", F.col(START_STATION_COL).alias("station"))
        .agg(F.count("*").alias("trips"))
    )
    top_stations = get_top_n_per_key(
        pickup_counts, ["gender"], [F.desc("trips"), "station"], 1
    )
    return top_stations.select(
        recode("gender", GENDER_LABELS).alias("gender_label"), "station", "trips"
    )


def rank_stations(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each station's PageRank `score`, using trip counts as edge weights."""
    edges = (
        _filter_trips_with_station_names(trips)
        .groupBy(F.col(START_STATION_COL).alias("source"), F.col(END).alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, damping=damping).withColumnRenamed("node", "station")
