"""Fresh output folders in the cluster's shared checkpoint folder.

Jobs that write (landing pages, appending partitions, publishing reports)
put their output under the folder the session names in `spark.checkpoint.dir`,
which a cluster points at shared storage. Each call gets a new folder, so
reruns and concurrent jobs never collide. Nothing is deleted but tables that a
job stored only on the way to its result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Lets a query's shuffle files go when it ends, not when the driver next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders of the tables stored on the way to another one.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, from the session's checkpoint setting."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call sparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root, named after the job."""
    return f"{shared_root(spark)}/lakeshore/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of queries that run in this block as soon as each ends."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the session's shared folder and read it back.

    Later steps then neither repeat the work nor depend on any one executor,
    and Spark knows the size of the result. Nothing but the write reads its
    shuffles, so their files go with it.
    """
    path = fresh_dir(df.sparkSession, label)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Store the table that `make` returns, and remove all tables that were stored to get it."""
    made: list[str] = []
    try:
        outer = _on_the_way.set(made)
        try:
            result = make()
        finally:
            _on_the_way.reset(outer)
        return stored(result, label)
    finally:
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
