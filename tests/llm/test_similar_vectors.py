import numpy as np
import pytest

from lakeshore.llm import similar_vectors as S
from tests.llm.corpus import folder, smallest_reachable


def table(spark, rows):
    """Vectors with columns that are named like those the operator makes."""
    filled = [(i, label, v, 1, 2, False) for i, label, v in rows]
    return spark.createDataFrame(
        filled, "vec_id long, label int, embedding array<float>, cell long, node long, good boolean"
    )


def plain(rows):
    """Links and components by comparing every two vectors."""
    usable = [(i, label, np.array(v, dtype=float)) for i, label, v in rows if label is not None and v and None not in v]
    usable = [(i, label, v / np.linalg.norm(v)) for i, label, v in usable if np.isfinite(v).all() and v.any()]
    links = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[1] == b[1] and a[2] @ b[2] >= 0.93]
    ids = [i for i, *_ in rows]
    roots = smallest_reachable(ids, links)
    ends = [x for link in links for x in link]
    return {i: (ends.count(i), roots[i]) for i in ids}


def found(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


def near(random, vector, cosine):
    """A vector at exactly that cosine to a unit vector."""
    other = random.standard_normal(len(vector))
    other -= (other @ vector) * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other)


def unit_vectors(random, n, width=64):
    rows = random.standard_normal((n, width))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_groups_match_comparing_all_vectors(spark, monkeypatch):
    """With borders this wide no pair is missed, so every count must agree."""
    monkeypatch.setattr(S, "BORDER", 1)
    monkeypatch.setattr(S, "BLOCK", 64 * 40)
    random = np.random.default_rng(2)
    middles = unit_vectors(random, 12)
    vectors = [near(random, middles[i % 12], random.uniform(0.95, 1)) for i in range(400)] + [middles[0]] * 30
    rows = [(i, i % 3, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    assert found(S.similar_vectors(table(spark, rows))) == plain(rows)


def test_recall_of_pairs_at_the_bound(spark):
    """Lone pairs just within the bound are the hardest to find; nearly all share a cell."""
    random = np.random.default_rng(4)
    first = unit_vectors(random, 4000)
    rows = [(2 * i, 0, v.tolist()) for i, v in enumerate(first)]
    rows += [(2 * i + 1, 0, near(random, v, 0.931).tolist()) for i, v in enumerate(first)]
    groups = found(S.similar_vectors(table(spark, rows)))
    assert sum(groups[2 * i + 1][1] == 2 * i for i in range(4000)) >= 0.98 * 4000


def test_odd_vectors_are_linked_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, 1, v) for i, v in enumerate([*odd, *odd])]
    rows += [(20, None, [1.0, 0.0]), (21, None, [1.0, 0.0]), (22, 1, [1.0, 0.0]), (23, 1, [2.0]), (24, 2, [1.0, 0.0]), (25, 1, [3e38, 1e38])]
    expected = {i: (0, i) for i, *_ in rows} | {22: (2, 22), 23: (2, 22), 25: (2, 22)}
    assert found(S.similar_vectors(table(spark, rows))) == expected


def test_repeated_rows_count_as_links(spark):
    rows = [(7, 1, [1.0, 0.0]), (7, 1, [1.0, 0.0]), (3, 1, [1.0, 0.1]), (9, 1, [0.0, 1.0])]
    got = sorted(map(tuple, S.similar_vectors(table(spark, rows)).collect()))
    assert got == [(3, 2, 3), (7, 2, 3), (7, 2, 3), (9, 0, 9)]


@pytest.mark.parametrize("rows", [[], [(1, 1, None)]])
def test_nothing_to_compare(spark, tmp_path, rows):
    got = S.duplicate_embeddings(spark, folder(tmp_path, embeddings=table(spark, rows)))
    assert [tuple(r) for r in got.collect()] == [(i, 0, i, True) for i, *_ in rows]
    assert got.columns == ["vec_id", "n_links", "component_id", "kept"]


def test_connected_groups_of_a_block_pair():
    linked = np.zeros((5, 4), dtype=bool)
    linked[[0, 2, 2, 4], [1, 1, 3, 0]] = True
    rows, columns = S.hanging_together(linked)
    assert rows.tolist() == [0, -1, 0, -1, 4] and columns.tolist() == [4, 0, -1, 0]
