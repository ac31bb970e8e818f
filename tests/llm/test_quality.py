import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from lakeshore.llm import languages, quality_classifier, quality_rules

from .corpus import SPACED, by_id, documents, folder, stored_texts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def data(name):
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def column(name, table, key, value):
    rows = pq.read_table(f"{data(name)}/{table}.parquet", columns=[key, value])
    return dict(zip(*(c.to_pylist() for c in rows.columns), strict=True))


def counts(text):
    text = text or ""
    words = SPACED.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)})
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed


def ranked_right(scores, labels):
    """The share of pairs of a good and a bad text in which the good one scores higher."""
    good, bad = (np.array([scores[d] for d, y in labels.items() if y == side]) for side in (1, 0))
    return np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))


def test_rule_counts_equal_plain_counting(spark, tmp_path):
    odd = [(1, None), (2, ""), (3, " \n \n"), (4, "a b c\na b c\n\na b c"), (5, "é ü   x\x0bx\r\nx"), (6, "a b " * 200_000), (7, "#" * 99)]
    root = folder(tmp_path, documents=documents(spark, odd), labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    for where, rows in ((root, odd), (data("sf0.01"), stored_texts("sf0.01"))):
        found = quality_rules.quality_verdicts(spark, where)
        assert by_id(found, *COUNTS) == {d: counts(t) for d, t in rows}
        assert found.where("kept AND base_failed").count() == 0


def test_rule_verdicts_follow_the_labels(spark):
    found = by_id(quality_rules.quality_verdicts(spark, data("sf0.01")), "base_failed", "probability")
    labels = {d: y for d, y in column("sf0.01", "labels", "doc_id", "quality").items() if not found[d][0]}
    assert ranked_right({d: p for d, (_, p) in found.items()}, labels) > 0.8


def test_quality_scores_on_held_out_documents(spark):
    found = by_id(quality_classifier.quality_scores(spark, data("sf0.01")), "held_out", "score", "predicted")
    labels = {d: y for d, y in column("sf0.01", "labels", "doc_id", "quality").items() if found[d][0]}
    assert ranked_right({d: s for d, (_, s, _) in found.items()}, labels) > 0.8
    assert all(0 <= s <= 1 and p == (s >= 0.7) for _, s, p in found.values())


def test_languages_of_held_out_documents(spark):
    found = by_id(languages.language_predictions(spark, data("sf0.1")), "held_out", "lang_pred")
    truth = column("sf0.1", "documents", "doc_id", "lang")
    right = [lang == truth[d] for d, (held, lang) in found.items() if held and truth[d] and lang != "und"]
    assert np.mean(right) > 0.95


def test_texts_without_letters_have_no_language(spark, tmp_path):
    # Of these documents only the seventh is in a fold to learn from and has letters.
    rows = [(1, None), (2, ""), (3, "12 !? 👍"), (7, "plain english words"), (5, "é"), (6, "x " * 1_000_000)]
    found = by_id(languages.language_predictions(spark, folder(tmp_path, documents=documents(spark, rows))), "lang_pred", "score")
    assert {d: lang for d, (lang, _) in found.items()} == {1: "und", 2: "und", 3: "und", 7: "en", 5: "en", 6: "en"}
    assert all(0 <= score <= 1 for _, score in found.values())
