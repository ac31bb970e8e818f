import math
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeshore.llm import ranking
from tests.llm.corpus import LOWER, documents, folder, stored_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(docs, items, best=10):
    """Every document scored for every item, one by one."""
    counted = [(i, c, c.total()) for i, c in ((i, terms(t)) for i, t in docs) if c]
    n_docs, all_terms = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item_id, text in set(items):
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms(text)}
        scores = []
        for doc_id, c, n in counted:
            m = 25 + (75 * n * n_docs) // all_terms
            score = sum(weight[t] * k * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t, k in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out)


def ranked(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


def items_table(spark, rows):
    """Items with columns that are named like those of the result."""
    filled = [(i, text, 0, "none") for i, text in rows]
    return spark.createDataFrame(filled, "item_id long, text string, rank int, score string")


def test_scores_and_ranks_of_stored_tables(spark, tmp_path):
    docs, items = stored_texts("sf0.001"), stored_texts("sf0.001", "benchmark", "item_id")
    path = folder(tmp_path, documents=documents(spark, docs), benchmark=items_table(spark, items))
    assert ranked(ranking.benchmark_matches(spark, path)) == plain_ranking(docs, items)


def test_odd_rows(spark):
    long_text = "tide moss Ember. " * 300_000
    docs = [(1, None), (2, ""), (3, " .,"), (4, "Tide"), (4, "tide pool"), (5, "tide"), (6, long_text), (7, "éclair 7b"), (8, "tide")]
    items = [(1, "TIDE tide éclair"), (1, "TIDE tide éclair"), (2, None), (3, ""), (4, "unheard words"), (5, "7B-ember"), (6, "...")]
    found = ranked(ranking.best_documents(documents(spark, docs), items_table(spark, items), best=3))
    assert found == plain_ranking(docs, items, best=3)
    assert [r[2] for r in found if r[0] == 1] == [7, 6, 4]


def test_no_documents_or_items(spark):
    docs, items = documents(spark, [(1, "tide")]), items_table(spark, [(1, "tide")])
    assert ranked(ranking.best_documents(docs.limit(0), items)) == []
    assert ranked(ranking.best_documents(docs, items.limit(0))) == []


def test_items_in_several_passes(spark, monkeypatch):
    docs = [(i, f"common word{i % 7} other{i % 5}") for i in range(60)]
    items = [(i, f"word{i} other{i} common") for i in range(9)]
    monkeypatch.setattr(ranking, "ITEM_BYTES", 50)
    assert ranked(ranking.best_documents(documents(spark, docs), items_table(spark, items))) == plain_ranking(docs, items)


WORDS = st.lists(st.sampled_from("abcdefghij"), min_size=1, max_size=12)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(WORDS, min_size=1, max_size=80), st.lists(WORDS, min_size=1, max_size=3))
def test_trees_find_what_full_scoring_finds(monkeypatch, docs, items):
    """Small leaves make deep trees, in which whole subtrees are skipped."""
    monkeypatch.setattr(ranking, "LEAF", 2)
    some = ranking.Items.of([(i, " ".join(words)) for i, words in enumerate(items)])
    weights = ranking.np.arange(1, len(some.numbers) + 1) * 1000
    search = ranking.Search(some, weights, best=3)
    vectors = [Counter(some.numbers[w.encode()] for w in words if w.encode() in some.numbers) for words in docs]
    held = [(i, v) for i, v in enumerate(vectors) if v]
    for part in (held[: len(held) // 2], held[len(held) // 2 :]):
        if part:
            flat = [sorted(v.items()) for _, v in part]
            entries = ranking.np.array([e for v in flat for e in v])
            rows = ranking.Rows(entries[:, 0], entries[:, 1], ranking.np.array([len(v) for v in flat]))
            search.add(rows, ranking.np.array([i for i, _ in part]))
    for item, found in enumerate(search.found):
        wanted = Counter(dict(zip(some.terms[item].tolist(), some.repeats[item].tolist(), strict=True)))
        scores = [(sum(int(weights[t]) * n * v[t] for t, n in wanted.items()), i) for i, v in held]
        assert found == sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], s[1]))[:3]
