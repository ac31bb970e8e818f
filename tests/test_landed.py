import pytest
from pyspark.sql import functions as F

from lakeshore.operators.positions import first_rows_in_order
from lakeshore.plans import landed as L
from tests.conftest import assert_same_rows, data_root

ROOTS = ["sf0.001", "odd"]

CASES = [
    (L.column_maxima, L.COLUMN_MAXIMA_SQL),
    (L.normalize_by_max, L.NORMALIZE_BY_MAX_SQL),
    (L.profiled_rows, L.PROFILED_ROWS_SQL),
    (L.label_extremes, L.LABEL_EXTREMES_SQL),
    (L.profile_slice, L.PROFILE_SLICE_SQL),
    (L.label_pair_counts, L.LABEL_PAIR_COUNTS_SQL),
    (L.partition_row_counts, L.PARTITION_ROW_COUNTS_SQL),
    (L.count_by_type, L.COUNT_BY_TYPE_SQL),
    (L.count_by_generation, L.COUNT_BY_GENERATION_SQL),
    (L.count_by_each, L.COUNT_BY_EACH_SQL),
    (L.column_widths, L.COLUMN_WIDTHS_SQL),
    (L.order_by_count, L.ORDER_BY_COUNT_SQL),
    (L.counts_side_by_side, L.COUNTS_SIDE_BY_SIDE_SQL),
    (L.entities_by_generation, L.ENTITIES_BY_GENERATION_SQL),
    (L.dedupe_landed_rows, L.DEDUPE_LANDED_ROWS_SQL),
    (L.slice_page, L.SLICE_PAGE_SQL),
    (L.lake_quality_by_file, L.LAKE_QUALITY_BY_FILE_SQL),
    (L.conflicting_entity_versions, L.CONFLICTING_ENTITY_VERSIONS_SQL),
]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    path = data_root(root)
    assert_same_rows(job(spark, path), path, sql)


def test_pages_follow_the_order(spark):
    # Made-up ids with gaps and a null.
    ids = [None, *range(3, 400, 3), 7, 1000]
    df = spark.createDataFrame([(v,) for v in ids], "entity_id int").repartition(5)
    page = first_rows_in_order(df, [F.col("entity_id").asc_nulls_first()], 40, 25).orderBy("position").collect()
    ordered = [None, *sorted(v for v in ids if v is not None)]
    assert [(r["entity_id"], r["position"]) for r in page] == [(ordered[i], i) for i in range(40, 65)]


def test_ranked_measures_have_dense_row_numbers(spark):
    numbers = [r["row_number"] for r in L.rank_measures(spark, data_root("sf0.001")).select("row_number").distinct().collect()]
    assert sorted(numbers) == list(range(1, L.landed_rows(spark, data_root("sf0.001")).count() + 1))
