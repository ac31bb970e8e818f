"""Catalog registration, partitioned outputs and published reports.

Input tables are registered in the session catalog as external tables over
their Parquet files, and jobs read them back by name. Partitioned outputs are
written after a `rebalance` hint on the partition columns: adaptive execution
then groups each directory's rows into few tasks (few, large files) and
splits a directory that holds a large share of the rows (a hot type) across
several tasks, so no task writes an unbounded share.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import measures as M
from lakeshore.operators import reports as R
from lakeshore.sources.csv_files import CSV_OPTIONS, read_csv, write_csv
from lakeshore.tables import FLAT_COLUMNS, FLAT_SCHEMA, LANDED_ROWS, LANDED_SCHEMA, MEASURES, table_path
from lakeshore.workspace import fresh_dir, shared_root

DATABASE = "creature_lake"

# The normalised landed rows in SQL over the landed_rows table.
NORMALIZE_LAKE_SQL = "SELECT " + ", ".join(
    [*FLAT_COLUMNS]
    + [f"CASE WHEN max({c}) OVER () = 0 THEN NULL ELSE {c} / max({c}) OVER () END AS {c}_norm" for c in MEASURES]
) + " FROM landed_rows"
NORM = [f"{c}_norm" for c in MEASURES]
NORMALIZED_SCHEMA = FLAT_SCHEMA + ", " + ", ".join(f"{c} double" for c in NORM)
PROFILED_SCHEMA = NORMALIZED_SCHEMA + ", weakest string, strongest string"
NORMALIZED_COLUMNS = [*FLAT_COLUMNS, *NORM]
PROFILED_COLUMNS = [*NORMALIZED_COLUMNS, "weakest", "strongest"]


class UnavailableFormat(RuntimeError):
    """The requested table format has no data source on this cluster."""


def table_location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def same_location(a: str | None, b: str) -> bool:
    return (a or "").rstrip("/").removeprefix("file:") == b.rstrip("/").removeprefix("file:")


def is_missing_format(err: Exception) -> bool:
    """Whether Spark failed because the cluster lacks a table format's data source."""
    return "DATA_SOURCE_NOT_FOUND" in str(err) or "Failed to find the data source" in str(err)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> str:
    """Register `path` as the external table `name` (database.table); safe to repeat.

    A table of that name over another location is re-pointed at `path`.
    Dropping an external table never deletes its files.
    """
    database = name.split(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(name):
        if same_location(table_location(spark, name), path):
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    return name


def register_landed(spark: SparkSession, root: str, table: str = LANDED_ROWS) -> str:
    """Register the landed rows of `root` as `creature_lake.<table>`."""
    return register_table(spark, f"{DATABASE}.{table}", table_path(root, LANDED_ROWS))


def read_catalog_table(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows read by their catalog name, with the registered columns and types."""
    name = register_landed(spark, root)
    return spark.table(name).select(*FLAT_COLUMNS, "source_file")


DEFAULT_LAKE_SQL = f"SELECT type, generation, count(*) AS rows FROM {DATABASE}.{LANDED_ROWS} GROUP BY type, generation"


def run_sql_to_results(spark: SparkSession, sql: str, results_root: str) -> DataFrame:
    """Run one user query and store its result under `results_root/<query id>`.

    The text is wrapped as a subquery, so only a query parses: statements
    that write, create or drop fail before anything runs, and the result
    location is chosen here, never by the query.
    """
    result = spark.sql(f"SELECT * FROM ({sql}\n) AS user_query")
    path = f"{results_root.rstrip('/')}/query-{uuid.uuid4().hex}"
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def run_lake_sql(spark: SparkSession, root: str, sql: str = DEFAULT_LAKE_SQL) -> DataFrame:
    """Register the lake tables, run a user's query over them and return the stored result."""
    register_landed(spark, root)
    return run_sql_to_results(spark, sql, f"{shared_root(spark)}/lakeshore/results")


def landed_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    return spark.table(register_landed(spark, root)).select(*FLAT_COLUMNS)


def normalized(df: DataFrame) -> DataFrame:
    return M.normalize_by_max(df.select(*FLAT_COLUMNS), MEASURES)


def profiled(df: DataFrame) -> DataFrame:
    return M.label_extremes(normalized(df), MEASURES)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], fmt: str = "parquet", mode: str = "append") -> None:
    """Write `df` with one directory per value of `columns`.

    A format without a data source fails with UnavailableFormat; there is no
    fallback to another format.
    """
    writer = df.hint("rebalance", *columns).write.format(fmt).mode(mode).partitionBy(*columns)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "static")
    try:
        writer.save(path)
    except Exception as err:
        if is_missing_format(err):
            raise UnavailableFormat(f"no data source for format {fmt!r} on this cluster") from err
        raise


def read_partitioned(spark: SparkSession, path: str, schema: str, columns: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read a partitioned dataset back with an explicit schema, in the given column order."""
    reader = spark.read.format(fmt).schema(schema)
    rows = read_csv(spark, path, schema) if fmt == "csv" else reader.load(path)
    # A partition path has one form for '' and null, which reads as null; flat rows always have a type.
    return rows.withColumn("type", F.coalesce("type", F.lit(""))).select(*columns) if "type" in columns else rows.select(*columns)


def check_separate(input_path: str, output_path: str) -> None:
    """Refuse an output path equal to, inside or around the input path."""
    a = input_path.rstrip("/") + "/"
    b = output_path.rstrip("/") + "/"
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"output {output_path!r} overlaps input {input_path!r}")


def append_normalized(landed: DataFrame, out: str) -> None:
    """Append the normalised rows to `out/parquet` and `out/csv`, one directory per type and generation."""
    rows = normalized(landed)
    for fmt in ("parquet", "csv"):
        write_partitioned(rows, f"{out}/{fmt}", ["type", "generation"], fmt, "append")


def normalize_lake(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the landed rows, append them partitioned, and read the Parquet output back."""
    out = fresh_dir(spark, "normalize_lake")
    append_normalized(landed_from_catalog(spark, root), out)
    return read_partitioned(spark, f"{out}/parquet", NORMALIZED_SCHEMA, NORMALIZED_COLUMNS)


PROFILE_KEYS = ["type", "generation", "strongest", "weakest"]


def overwrite_profile(landed: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Replace the dataset `out` by the profiled rows, partitioned by type, generation and labels."""
    write_partitioned(profiled(landed), out, PROFILE_KEYS, fmt, "overwrite")


def profile_to(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> str:
    """Overwrite `out` with the profiled landed rows of `root`; `out` must lie apart from them."""
    source = table_path(root, LANDED_ROWS)
    check_separate(source, out)
    overwrite_profile(spark.read.parquet(source), out, fmt)
    return out


def profile_lake(spark: SparkSession, root: str) -> DataFrame:
    """Profile the landed rows into a new partitioned dataset and read it back."""
    out = profile_to(spark, root, fresh_dir(spark, "profile_lake"))
    return read_partitioned(spark, out, PROFILED_SCHEMA, PROFILED_COLUMNS)


def profile_delta(spark: SparkSession, root: str) -> DataFrame:
    """The profile job with Delta as its table format, read back from the Delta table.

    Raises UnavailableFormat, before anything is written, on a cluster without
    the Delta Lake data source.
    """
    out = profile_to(spark, root, fresh_dir(spark, "profile_delta"), "delta")
    rows = spark.read.format("delta").load(out)
    return rows.withColumn("type", F.coalesce("type", F.lit(""))).select(*PROFILED_COLUMNS)


def append_partitioned(spark: SparkSession, root: str, fmt: str = "parquet", runs: int = 2) -> DataFrame:
    """Append the normalised rows `runs` times to a new dataset partitioned by type and generation."""
    out = fresh_dir(spark, "append_partitioned")
    rows = normalized(spark.read.parquet(table_path(root, LANDED_ROWS)))
    for _ in range(runs):
        write_partitioned(rows, out, ["type", "generation"], fmt, "append")
    return read_partitioned(spark, out, NORMALIZED_SCHEMA, NORMALIZED_COLUMNS, fmt)


def overwrite_partitioned(spark: SparkSession, root: str, fmt: str = "parquet", keep_type: str = "tide") -> DataFrame:
    """Write all profiled rows, then overwrite the whole dataset with those of one type."""
    out = fresh_dir(spark, "overwrite_partitioned")
    rows = profiled(spark.read.parquet(table_path(root, LANDED_ROWS)))
    write_partitioned(rows, out, PROFILE_KEYS, fmt, "overwrite")
    write_partitioned(rows.where(F.col("type") == keep_type), out, PROFILE_KEYS, fmt, "overwrite")
    return read_partitioned(spark, out, PROFILED_SCHEMA, PROFILED_COLUMNS, fmt)


def write_parquet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the landed rows as Parquet with the declared schema to a fresh path and read them back."""
    path = fresh_dir(spark, "write_parquet_rows")
    rows = spark.read.parquet(table_path(root, LANDED_ROWS))
    typed = rows.select(*[F.col(c).cast(t) for c, t in (f.split() for f in LANDED_SCHEMA.split(", "))])
    typed.write.mode("errorifexists").parquet(path)
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def write_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the 12 flat columns as CSV with a header to a fresh path and read them back by name."""
    path = fresh_dir(spark, "write_csv_rows")
    rows = spark.read.parquet(table_path(root, LANDED_ROWS)).select(*FLAT_COLUMNS)
    write_csv(rows, path, mode="errorifexists")
    return read_csv(spark, path, FLAT_SCHEMA)


def frequency_table(df: DataFrame) -> DataFrame:
    """Type and generation counts, most frequent first, side by side by position."""
    return R.counts_side_by_side(df, "type", "generation")


def publish(report: DataFrame, reports_root: str, run_ts: str) -> str:
    """Save `report` as `reports_root/report-<run_ts>`; an existing report is never replaced.

    A report has one row per frequency position (bounded by the number of
    distinct types and generations), so it is written as a single CSV file.
    """
    path = f"{reports_root.rstrip('/')}/report-{run_ts}"
    write_csv(report.coalesce(1), path, mode="errorifexists")
    return path


def frequency_report(spark: SparkSession, root: str, run_ts: str = "2026-07-01T00:00:00") -> DataFrame:
    """Count landed rows by type and by generation, publish the report, return it as published."""
    report = frequency_table(landed_from_catalog(spark, root))
    path = publish(report, f"{fresh_dir(spark, 'lake')}/reports", run_ts)
    schema = "position int, type string, type_count bigint, generation int, generation_count bigint"
    return read_csv(spark, path, schema)


def publish_report(spark: SparkSession, root: str) -> DataFrame:
    """Publish the frequency report for two run timestamps and count each report's rows."""
    reports_root = f"{fresh_dir(spark, 'lake')}/reports"
    report = frequency_table(landed_from_catalog(spark, root))
    names = []
    for ts in ["2026-07-01T00:00:00", "2026-07-02T00:00:00"]:
        publish(report, reports_root, ts)
        names.append(f"report-{ts}")
    counts = [spark.read.options(header="true").csv(f"{reports_root}/{n}").select(F.lit(n).alias("report_name")) for n in names]
    union = counts[0].unionByName(counts[1])
    return union.groupBy("report_name").agg(F.count(F.lit(1)).alias("rows"))
