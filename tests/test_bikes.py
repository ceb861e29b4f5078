from datetime import datetime

import pytest

from citytally.plans.bikes import jobs, load, movements, stations
from citytally.session import session_settings
from citytally.sources.feeds import BIKE_TRIPS, DOCK_EVENTS
from tests.support import to_multiset, table, write_csv_file

NOON = datetime(2018, 5, 1, 12)


def test_round_trip_counts_twice_per_station_and_once_per_pair(spark):
    rows = [("A", "B"), ("B", "A"), ("A", "A"), ("B", ""), (None, "a")]
    trips = table(spark, BIKE_TRIPS, "start_station_name end_station_name", rows)
    assert dict(stations.count_trips_per_station(trips).collect()) == {
        "A": 4,
        "B": 3,
        "a": 1,
    }
    assert stations.find_stations_above_threshold(trips, 3).collect() == [("A", 4)]
    assert to_multiset(stations.count_trips_per_station_pair(trips)) == to_multiset(
        [("A", "B", 2), ("A", "A", 1)]
    )


def test_top_station_ties_break_by_ascending_name(spark):
    rows = [("B", "Subscriber", 2), ("A", "Subscriber", 2), ("B", "subscriber", 2)]
    rows += [("C", "Subscriber", 7), ("", "Subscriber", 0)]
    trips = table(spark, BIKE_TRIPS, "start_station_name usertype gender", rows)
    assert stations.get_top_start_station_per_gender(trips).collect() == [
        ("Female", "A", 1)
    ]


@pytest.mark.parametrize(
    ("kinds", "peak"),
    [
        ("dock undock undock dock", 1),
        ("undock undock dock dock", 2),
        ("dock UNDOCK fault", 0),
    ],
)
def test_events_with_equal_timestamps_are_applied_in_feed_order(spark, kinds, peak):
    events = table(
        spark, DOCK_EVENTS, "event_time event_kind", [(NOON, k) for k in kinds.split()]
    )
    assert load.compute_peak_bikes_in_use(events).collect() == [(peak,)]


def test_back_to_back_trips_do_not_overlap(spark):
    minutes = [(10, 20), (20, 30), (15, 15), (25, 12)]
    rows = [[f"2018-05-01 10:{minute}:00" for minute in trip] for trip in minutes]
    trips = table(spark, BIKE_TRIPS, "starttime stoptime", rows)
    assert load.compute_peak_concurrent_trips(trips).collect() == [(1,)]


def test_ride_pairs_last_undock_with_next_dock(spark):
    kinds = "dock undock undock fault dock dock undock".split()
    rows = [(NOON, 1, station, kind) for station, kind in enumerate(kinds)] + [
        (NOON, 2, 9, "dock")
    ]
    events = table(spark, DOCK_EVENTS, "event_time bikeid station_id event_kind", rows)
    assert movements.reconstruct_rides(events).collect() == [(3, 1, NOON, NOON, 2, 4)]


def test_duplicate_trip_is_not_counted_as_relocation(spark):
    legs = [(10, 1, 2), (10, 1, 9), (11, 3, None), (12, 4, 5), (13, 5, 6)]
    rows = [(7, f"2018-05-01 {hour}:00:00", start, end) for hour, start, end in legs]
    trips = table(
        spark, BIKE_TRIPS, "bikeid starttime start_station_id end_station_id", rows
    )
    assert movements.count_relocations(trips).collect() == [(2, 3, 1, 1)]


def test_first_rides_are_written_verbatim_in_date_order(spark, tmp_path):
    starts = [
        "05-02 08:00:00+00",
        "05-02 08:00:00",
        "05-01 23:00:00-04",
        "05-01 25:00:00",
    ]
    lines = [f'007,61,2018-{start},,"Sq, ""Ave""", 1980' for start in starts]
    header = "bikeid,tripduration,starttime,stoptime,start_station_name,birth_year"
    (tmp_path / "trips.csv").write_text("\n".join([header, *lines]))
    jobs.write_first_rides(spark, str(tmp_path / "trips.csv"), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().splitlines() == [lines[2], lines[0]]


def test_custom_format_timestamps_are_parsed_as_wall_clock_time(spark, tmp_path):
    starts = [
        "2/1/2015 0:00",
        "03/11/2018 2:30",
        "2018-05-01 02:00:00",
        "2/30/2015 0:00",
        "x",
    ]
    path = write_csv_file(tmp_path / "trips.csv", ["starttime"], zip(starts))
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hourly_counts = jobs.count_trips_per_hour(
            spark, path, time_format="M/d/yyyy H:mm"
        )
        assert dict(hourly_counts.collect()) == {0: 1, 2: 2}
