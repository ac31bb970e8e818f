import pytest

ROOTS = ["sf0.001", "odd"]


def test_gaps_and_overlaps_on_odd_ranges(spark):
    ranges = spark.createDataFrame(
        [("f1", 1, 20), ("f2", 21, 40), ("f3", 30, 79), ("f4", 100, 119), ("f5", 100, 119), ("f6", 200, 200)],
        "source_file string, first long, last long",
    )
    from lakeshore.operators import intervals

    gaps = sorted(tuple(r) for r in intervals.coverage_gaps(ranges, "first", "last").collect())
    assert gaps == [(80, 99, 20), (120, 199, 80)]
    pairs = sorted(tuple(r) for r in intervals.overlapping_pairs(ranges, "source_file", "first", "last", block=8).collect())
    assert pairs == [("f2", "f3", 11), ("f4", "f5", 20)]
