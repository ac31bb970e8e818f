from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeshore import workspace


def files_below(folder):
    return {path for path in Path(folder.removeprefix("file:")).rglob("*") if path.is_file()}


def test_tables_on_the_way_to_another_one_go(spark):
    root = workspace.shared_root(spark)
    before = files_below(root)
    earlier = workspace.stored(spark.range(3), "earlier")

    def make():
        inner = workspace.stored_alone(spark, lambda: workspace.stored(earlier, "first").where("id > 0"), "second")
        return inner.where("id > 1")

    result = workspace.stored_alone(spark, make, "result")
    assert [r["id"] for r in result.collect()] == [2]
    assert earlier.count() == 3
    made = {path.relative_to(root.removeprefix("file:")).parts[1].partition("-")[0] for path in files_below(root) - before}
    assert made == {"earlier", "result"}


def test_tables_on_the_way_go_after_an_error(spark):
    root = workspace.shared_root(spark)
    before = files_below(root)

    def make():
        workspace.stored(spark.range(3), "first")
        raise KeyError

    with pytest.raises(KeyError):
        workspace.stored_alone(spark, make, "result")
    assert files_below(root) == before


def test_storing_leaves_the_session_as_it_was(spark):
    before = spark.conf.get(workspace.FREE_SHUFFLES, None)
    counted = workspace.stored(spark.range(100).groupBy((F.col("id") % 7).alias("n")).count(), "counts")
    assert counted.count() == 7
    assert spark.conf.get(workspace.FREE_SHUFFLES, None) == before
