import os

import pytest

from lakeshore.sources.csv_files import read_csv
from lakeshore.plans import landed as L
from lakeshore.plans import publish as P
from tests.conftest import assert_same_rows, data_root, rows_of_spark

ROOTS = ["sf0.001", "odd"]

NORMALIZED_SQL = f"SELECT * EXCLUDE (source_file) FROM ({L.NORMALIZE_BY_MAX_SQL})"


@pytest.mark.parametrize("root", ROOTS)
def test_read_catalog_table_equals_scan(spark, root):
    path = data_root(root)
    assert rows_of_spark(P.read_catalog_table(spark, path)) == rows_of_spark(L.scan_parquet_lake(spark, path))


@pytest.mark.parametrize("root", ROOTS)
def test_write_parquet_rows_round_trip(spark, root):
    path = data_root(root)
    assert rows_of_spark(P.write_parquet_rows(spark, path)) == rows_of_spark(L.scan_parquet_lake(spark, path))


@pytest.mark.parametrize("root", ROOTS)
def test_write_csv_rows_round_trip(spark, root):
    path = data_root(root)
    want = rows_of_spark(L.scan_parquet_lake(spark, path).drop("source_file"))
    assert rows_of_spark(P.write_csv_rows(spark, path)) == want


@pytest.mark.parametrize("root", ROOTS)
def test_normalize_lake(spark, root):
    path = data_root(root)
    assert_same_rows(P.normalize_lake(spark, path), path, NORMALIZED_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_profile_lake(spark, root):
    path = data_root(root)
    assert_same_rows(P.profile_lake(spark, path), path, L.PROFILED_ROWS_SQL)


def test_append_twice_doubles(spark):
    path = data_root("odd")
    assert_same_rows(P.append_partitioned(spark, path), path, f"{NORMALIZED_SQL} UNION ALL {NORMALIZED_SQL}")


def test_overwrite_keeps_only_new_rows(spark):
    path = data_root("odd")
    assert_same_rows(P.overwrite_partitioned(spark, path), path, f"SELECT * FROM ({L.PROFILED_ROWS_SQL}) WHERE type = 'tide'")


def test_frequency_report(spark):
    path = data_root("odd")
    assert_same_rows(P.frequency_report(spark, path), path, L.COUNTS_SIDE_BY_SIDE_SQL)


def test_publish_report_keeps_both_and_refuses_replace(spark):
    path = data_root("sf0.001")
    got = {r["report_name"]: r["rows"] for r in P.publish_report(spark, path).collect()}
    n = P.frequency_report(spark, path).count()
    assert got == {"report-2026-07-01T00:00:00": n, "report-2026-07-02T00:00:00": n}
    root = P.fresh_dir(spark, "reports")
    report = P.frequency_table(L.landed_rows(spark, path))
    P.publish(report, root, "2026-07-01T00:00:00")
    with pytest.raises(Exception):
        P.publish(report, root, "2026-07-01T00:00:00")


def test_profile_refuses_overlapping_output(spark):
    path = data_root("odd")
    with pytest.raises(ValueError):
        P.profile_to(spark, path, path)


def test_unavailable_format_fails_clearly(spark):
    path = data_root("odd")
    with pytest.raises(P.UnavailableFormat):
        P.profile_to(spark, path, P.fresh_dir(spark, "profile"), fmt="no_such_format")


def test_run_lake_sql_refuses_statements(spark):
    path = data_root("odd")
    out = P.run_lake_sql(spark, path)
    assert out.count() > 0
    with pytest.raises(Exception):
        P.run_lake_sql(spark, path, "DROP TABLE creature_lake.landed_rows")
    assert spark.catalog.tableExists("creature_lake.landed_rows")


def test_csv_copies_keep_edge_spaces(spark, tmp_path):
    # Made-up types that differ only in spaces.
    types = ["tide", " tide", "tide ", ""]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(types)], "name string, generation int")
    P.write_partitioned(df, f"{tmp_path}/rows", ["generation"], "csv")
    back = P.read_partitioned(spark, f"{tmp_path}/rows", "name string, generation int", ["generation", "name"], "csv")
    assert {r["generation"]: r["name"] for r in back.collect()} == dict(enumerate(types))
    path = P.publish(df, f"{tmp_path}/reports", "now")
    assert {r["name"] for r in read_csv(spark, path, "name string, generation int").collect()} == set(types)


def test_lake_sql_may_end_in_a_comment(spark, tmp_path):
    assert P.run_sql_to_results(spark, "SELECT 1 AS one -- a comment", str(tmp_path)).first()["one"] == 1


def test_delta_profile_names_the_missing_source_and_writes_nothing(spark):
    folder = P.shared_root(spark).removeprefix("file:") + "/lakeshore"
    before = os.listdir(folder)
    with pytest.raises(P.UnavailableFormat, match="delta"):
        P.profile_delta(spark, data_root("odd"))
    assert os.listdir(folder) == before
