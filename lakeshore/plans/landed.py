"""Jobs over the flat rows landed in the lake's Parquet page files.

Each job takes the session and the folder holding the lake's tables and
returns a lazy DataFrame. The `*_SQL` constants state the same results in
plain SQL over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators import measures as M
from lakeshore.operators import reports as R
from lakeshore.operators.positions import first_rows_in_order, with_row_ids
from lakeshore.tables import FLAT_COLUMNS, LANDED_ROWS, MEASURES, read_table

NORM = [f"{c}_norm" for c in MEASURES]


def landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed flat rows with their page file, in the declared column order."""
    return read_table(spark, root, LANDED_ROWS).select(*FLAT_COLUMNS, "source_file")


def scan_parquet_lake(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row of the Parquet page files, repeats kept."""
    return landed_rows(spark, root)


def column_maxima(spark: SparkSession, root: str) -> DataFrame:
    """The table-wide maximum of each measure, in one row."""
    return M.column_maxima(landed_rows(spark, root), MEASURES)


def normalize_by_max(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with each measure divided by its table-wide maximum."""
    return M.normalize_by_max(landed_rows(spark, root), MEASURES)


def normalized_rows(spark: SparkSession, root: str) -> DataFrame:
    """The 12 flat columns plus the six `_norm` columns (page file dropped)."""
    return M.normalize_by_max(landed_rows(spark, root).select(*FLAT_COLUMNS), MEASURES)


def profiled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Normalised rows labelled with their weakest and strongest measure."""
    return M.label_extremes(normalized_rows(spark, root), MEASURES)


def label_extremes(spark: SparkSession, root: str) -> DataFrame:
    """The flat columns with each row's weakest and strongest measure name."""
    return profiled_rows(spark, root).select(*FLAT_COLUMNS, "weakest", "strongest")


def rank_measures(spark: SparkSession, root: str) -> DataFrame:
    """Each row's non-null normalised measures ordered from weakest to strongest."""
    numbered = with_row_ids(landed_rows(spark, root).checkpoint(), "row_number")
    return M.rank_measures(M.normalize_by_max(numbered, MEASURES), MEASURES, id_col="row_number")


def profile_slice(spark: SparkSession, root: str, type_value: str = "tide", generation: int = 1) -> DataFrame:
    """One (type, generation) slice of the profiled lake; maxima stay table-wide.

    The slice filter is pushed to the Parquet scan, while the maxima come from
    their own aggregate over the whole table.
    """
    rows = profiled_rows(spark, root)
    return rows.where((F.col("type") == F.lit(type_value)) & (F.col("generation") == F.lit(generation)))


def label_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Profiled rows per (type, strongest, weakest)."""
    return profiled_rows(spark, root).groupBy("type", "strongest", "weakest").agg(F.count(F.lit(1)).alias("rows"))


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per output partition of the four-key layout, with the two-key partition size.

    The window runs over the aggregated counts, partitioned by the two keys,
    so each window partition holds at most one row per label pair.
    """
    counts = (
        profiled_rows(spark, root)
        .groupBy("type", "generation", "strongest", "weakest")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counts.withColumn("pair_rows", F.sum("rows").over(Window.partitionBy("type", "generation")))


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by(landed_rows(spark, root), "type")


def count_by_generation(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by(landed_rows(spark, root), "generation")


def count_by_each(spark: SparkSession, root: str) -> DataFrame:
    return R.count_by_each(landed_rows(spark, root), ["type", "generation"])


def column_widths(spark: SparkSession, root: str, pad: int = 4) -> DataFrame:
    return R.column_widths(landed_rows(spark, root), pad)


def counts_side_by_side(spark: SparkSession, root: str) -> DataFrame:
    return R.counts_side_by_side(landed_rows(spark, root), "type", "generation")


def order_by_count(spark: SparkSession, root: str) -> DataFrame:
    counts = R.count_by(landed_rows(spark, root), "type")
    return R.order_by_count(counts, "type").select("position", "type", "count")


def entities_by_generation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities and rows per generation."""
    return landed_rows(spark, root).groupBy("generation").agg(
        F.countDistinct("entity_id").alias("entities"), F.count(F.lit(1)).alias("rows")
    )


def dedupe_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct flat row once, with the number of page files holding it."""
    return landed_rows(spark, root).groupBy(*FLAT_COLUMNS).agg(F.countDistinct("source_file").alias("files"))


def slice_page(spark: SparkSession, root: str, limit: int = 20, offset: int = 0) -> DataFrame:
    """`limit` entities after `offset` in ascending entity order, with their position."""
    ids = landed_rows(spark, root).select("entity_id").distinct()
    return first_rows_in_order(ids, [F.col("entity_id").asc_nulls_first()], offset, limit).select(
        "position", "entity_id"
    )


def lake_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Data quality counts per page file.

    Rows are first collapsed to distinct flat rows per file (map-side partial
    counts), so a large file is summarised without holding its rows.
    """
    distinct_rows = landed_rows(spark, root).groupBy("source_file", *FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    all_zero = F.lit(True)
    for c in MEASURES:
        all_zero = all_zero & F.coalesce(F.col(c) == 0, F.lit(False))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return distinct_rows.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.countDistinct("entity_id").alias("entities"),
        rows_where(all_zero).alias("zero_measure_rows"),
        rows_where(F.col("basespeed").isNull()).alias("null_speed_rows"),
        rows_where(F.col("generation") == 0).alias("zero_generation_rows"),
        rows_where(F.col("weight") == 0).alias("zero_weight_rows"),
        rows_where(F.col("name") == "").alias("empty_name_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def conflicting_entity_versions(spark: SparkSession, root: str) -> DataFrame:
    """Entities that two or more page files describe with different row sets.

    A version is the sorted set of distinct flat rows one file holds for an
    entity; it is bounded by the entity's type entries, not by the data.
    """
    flat = F.struct(*FLAT_COLUMNS)
    versions = (
        landed_rows(spark, root)
        .groupBy("entity_id", "source_file")
        .agg(F.sort_array(F.collect_set(flat)).alias("version"))
    )
    return (
        versions.groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("files"), F.countDistinct("version").alias("versions"))
        .where((F.col("files") >= 2) & (F.col("versions") > 1))
    )


def approx_entities_per_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct entities per type from a HyperLogLog++ sketch (about 1% standard error)."""
    return landed_rows(spark, root).groupBy("type").agg(
        F.approx_count_distinct("entity_id", rsd=0.01).alias("entities")
    )


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of each measure, from one pass of sketches."""
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    sketches = landed_rows(spark, root).agg(
        *[F.percentile_approx(c, probs, 10000).alias(c) for c in MEASURES]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("q")) for c in MEASURES])
    return sketches.select(F.explode(rows).alias("r")).select(
        F.col("r.measure").alias("measure"),
        F.col("r.q")[0].alias("p50"),
        F.col("r.q")[1].alias("p90"),
        F.col("r.q")[2].alias("p99"),
    )


_NORM_SQL = ",\n       ".join(
    f"CASE WHEN max({c}) OVER () = 0 THEN NULL ELSE {c} / max({c}) OVER () END AS {c}_norm" for c in MEASURES
)

COLUMN_MAXIMA_SQL = "SELECT " + ", ".join(f"max({c}) AS {c}" for c in MEASURES) + " FROM landed_rows"

NORMALIZE_BY_MAX_SQL = f"SELECT *,\n       {_NORM_SQL}\nFROM landed_rows"

# Labels by explicit comparisons: weakest takes the first column equal to the
# least value, strongest the last column equal to the greatest.
_LEAST = "least(" + ", ".join(f"{c}_norm" for c in MEASURES) + ")"
_GREATEST = "greatest(" + ", ".join(f"{c}_norm" for c in MEASURES) + ")"
_WEAKEST = "CASE " + " ".join(f"WHEN {c}_norm = {_LEAST} THEN '{c}'" for c in MEASURES) + " END"
_STRONGEST = "CASE " + " ".join(f"WHEN {c}_norm = {_GREATEST} THEN '{c}'" for c in reversed(MEASURES)) + " END"
_FLAT = ", ".join(FLAT_COLUMNS)
_NORM_COLS = ", ".join(NORM)

PROFILED_ROWS_SQL = f"""
WITH n AS ({NORMALIZE_BY_MAX_SQL})
SELECT {_FLAT}, {_NORM_COLS}, {_WEAKEST} AS weakest, {_STRONGEST} AS strongest FROM n"""

LABEL_EXTREMES_SQL = f"SELECT {_FLAT}, weakest, strongest FROM ({PROFILED_ROWS_SQL})"

PROFILE_SLICE_SQL = f"SELECT * FROM ({PROFILED_ROWS_SQL}) WHERE type = 'tide' AND generation = 1"

LABEL_PAIR_COUNTS_SQL = f"""
SELECT type, strongest, weakest, count(*) AS rows FROM ({PROFILED_ROWS_SQL}) GROUP BY ALL"""

PARTITION_ROW_COUNTS_SQL = f"""
SELECT type, generation, strongest, weakest, count(*) AS rows,
       sum(count(*)) OVER (PARTITION BY type, generation) AS pair_rows
FROM ({PROFILED_ROWS_SQL}) GROUP BY type, generation, strongest, weakest"""

COUNT_BY_TYPE_SQL = "SELECT type, count(*) AS count FROM landed_rows GROUP BY type"

COUNT_BY_GENERATION_SQL = "SELECT generation, count(*) AS count FROM landed_rows GROUP BY generation"

COUNT_BY_EACH_SQL = """
SELECT 'type' AS dimension, type AS value, count(*) AS count FROM landed_rows GROUP BY type
UNION ALL
SELECT 'generation', CAST(generation AS VARCHAR), count(*) FROM landed_rows GROUP BY generation"""

COLUMN_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(4 + greatest({len(c)}, coalesce(max(length(CAST({c} AS VARCHAR))), 0)) AS INT) AS width FROM landed_rows"
    for c in [*FLAT_COLUMNS, "source_file"]
)

ORDER_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, type ASC) AS INT) AS position, type, count(*) AS count
FROM landed_rows GROUP BY type"""

COUNTS_SIDE_BY_SIDE_SQL = """
WITH t AS (SELECT type, count(*) AS type_count,
                  row_number() OVER (ORDER BY count(*) DESC, type) AS position
           FROM landed_rows GROUP BY type),
     g AS (SELECT generation, count(*) AS generation_count,
                  row_number() OVER (ORDER BY count(*) DESC, generation) AS position
           FROM landed_rows GROUP BY generation)
SELECT CAST(coalesce(t.position, g.position) AS INT) AS position, type, type_count, generation, generation_count
FROM t FULL JOIN g ON t.position = g.position"""

ENTITIES_BY_GENERATION_SQL = """
SELECT generation, count(DISTINCT entity_id) AS entities, count(*) AS rows FROM landed_rows GROUP BY generation"""

DEDUPE_LANDED_ROWS_SQL = f"""
SELECT {_FLAT}, count(DISTINCT source_file) AS files FROM landed_rows GROUP BY ALL"""

SLICE_PAGE_SQL = """
SELECT position, entity_id FROM (
  SELECT entity_id, row_number() OVER (ORDER BY entity_id) - 1 AS position
  FROM (SELECT DISTINCT entity_id FROM landed_rows))
WHERE position >= 0 AND position < 20"""

LAKE_QUALITY_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS rows, count(DISTINCT entity_id) AS entities,
       count(*) FILTER (WHERE {' AND '.join(f'{c} = 0' for c in MEASURES)}) AS zero_measure_rows,
       count(*) FILTER (WHERE basespeed IS NULL) AS null_speed_rows,
       count(*) FILTER (WHERE generation = 0) AS zero_generation_rows,
       count(*) FILTER (WHERE weight = 0) AS zero_weight_rows,
       count(*) FILTER (WHERE name = '') AS empty_name_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_FLAT} FROM landed_rows d
                                         WHERE d.source_file IS NOT DISTINCT FROM l.source_file)) AS repeated_rows
FROM landed_rows l GROUP BY source_file"""

CONFLICTING_ENTITY_VERSIONS_SQL = f"""
WITH v AS (SELECT entity_id, source_file, list_sort(list(DISTINCT ({_FLAT}))) AS version
           FROM landed_rows GROUP BY entity_id, source_file)
SELECT entity_id, count(*) AS files, count(DISTINCT version) AS versions
FROM v GROUP BY entity_id HAVING count(*) >= 2 AND count(DISTINCT version) > 1"""
