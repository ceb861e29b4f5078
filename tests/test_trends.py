import random
from fractions import Fraction

from citytally.operators.trends import rounded_slope, yearly_columns, yearly_slope


def exact_slope(points):
    mean = Fraction(sum(points), len(points))
    variance = sum((x - mean) ** 2 for x in points)
    covariance = sum((x - mean) * y for x, y in points.items())
    return covariance / variance if variance else None


def test_yearly_slope_over_five_years(spark):
    expected = {
        (4, 4, 0, 44, 0): 3.2,
        (0, 0, 0, 20, 0): 2.0,
        (1, 0, 0, 0, 0): -0.2,
        (4, 4, 0, 16, 0): 0.4,
        (0, 0, 0, 12, 0): 1.2,
    }
    years = range(2015, 2020)
    counts = spark.createDataFrame(list(expected), yearly_columns("n", years))
    slopes = counts.select("*", yearly_slope("n", years)).collect()
    assert {row[:-1]: row[-1] for row in slopes} == expected


def test_yearly_slope_supports_non_consecutive_years(spark):
    points = {2011: 7, 2012: 1, 2019: 30}
    counts = spark.createDataFrame(
        [tuple(points.values())], yearly_columns("n", points)
    )
    assert counts.select(yearly_slope("n", list(points))).first()[0] == float(
        exact_slope(points)
    )


def test_rounded_slope_per_key_matches_exact_arithmetic(spark):
    rng = random.Random(10)
    series = [{2012: 1, 2020: y} for y in range(9)] + [{1: 10**12, 9999: 1}]
    for _ in range(500):
        years = rng.sample(range(2012, 2021), rng.randint(1, 9))
        series.append({year: rng.randint(1, 30) for year in years})
    rows = [(key, x, y) for key, points in enumerate(series) for x, y in points.items()]
    points = spark.createDataFrame(rows, ["key", "x", "y"])
    slopes = points.groupBy("key").agg(rounded_slope("x", "y"))
    assert dict(slopes.collect()) == {
        key: None if slope is None else float(round(slope, 2))
        for key, slope in enumerate(map(exact_slope, series))
    }
