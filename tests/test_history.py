import json

import pytest

from lakeshore.plans import history as H
from tests.conftest import assert_same_rows, data_root, rows_of_spark, duck
from tests.staging import Staged

ROOTS = ["sf0.001", "odd"]


@pytest.mark.parametrize("root", ROOTS)
def test_late_arrivals(spark, root):
    path = data_root(root)
    assert_same_rows(H.late_arrivals(spark, path), path, H.LATE_ARRIVALS_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_doc_changes_against_parsed_json(spark, root):
    path = data_root(root)
    pairs = duck(path).execute(H.DOC_CHANGE_PAIRS_SQL).fetchall()
    want = sorted(((u, d, p, json.loads(b) != json.loads(pb)) for u, d, p, b, pb in pairs), key=repr)
    assert rows_of_spark(H.doc_changes(spark, path)) == want


@pytest.mark.parametrize("root", ROOTS)
def test_daily_distinct_urls_within_two_percent(spark, root):
    path = data_root(root)
    exact = {
        d: (f, u)
        for d, f, u in duck(path).execute(
            "SELECT CAST(fetched_at AS DATE), count(*), count(DISTINCT url) FROM creature_docs GROUP BY 1"
        ).fetchall()
    }
    got = {r["day"]: (r["fetches"], r["urls"]) for r in H.approx_daily_distinct_urls(spark, path).collect()}
    assert set(got) == set(exact)
    for day, (fetches, urls) in got.items():
        assert fetches == exact[day][0]
        assert urls <= fetches
        assert abs(urls - exact[day][1]) <= 0.02 * exact[day][1]


def test_previous_in_group_spans_partitions(spark):
    from lakeshore.operators.ordered import previous_in_group

    rows = [("u", i, i * 10) for i in range(40)] + [("v", 100, 1), ("w", 200, 2), ("w", 201, 3)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = sorted(tuple(r) for r in previous_in_group(df, "g", ["o"], ["v"], partitions=6).collect())
    want = sorted(
        [("u", i, i * 10, (i - 1) * 10 if i else None) for i in range(40)]
        + [("v", 100, 1, None), ("w", 200, 2, None), ("w", 201, 3, 2)]
    )
    assert got == want


def test_bodies_are_compared_by_value(spark, tmp_path):
    # Made-up bodies of one document, fetched one after another.
    bodies = [
        ('{"a": 100, "b": "é"}', None), ('{"b":"\\u00e9","a":1e2}', False), ('{"a":7,"a":100.0,"b":"é"}', False), ('{"a":"100","b":"é"}', True),
        ('{"a":[1,2]}', True), ('{"a":[2,1]}', True), ('{"a":{"0":2,"1":1}}', True), ('{"a":0}', True), ('{"a":-0.0}', False),
        ('{"a":12345678901234567890123456789012345678901}', True), ('{"a":12345678901234567890123456789012345678902}', True), ('{"a":true}', True),
        ('{"a":1}', True), ('{"a":"\\ud800"}', True),
    ]
    staged = Staged()
    for n, (body, _) in enumerate(bodies):
        staged.doc(1, 0, "a", body, on=n)
    found = H.doc_changes(spark, staged.write(spark, tmp_path)).collect()
    assert {r["doc_id"]: r["changed"] for r in found} == {n: changed for n, (_, changed) in enumerate(bodies) if n}
