from lakeshore.llm.tables import map_texts

from .corpus import by_id, documents


def test_texts_come_in_small_lists_and_stay_if_asked(spark):
    def together(texts):
        return {"together": [len(texts)] * len(texts)}

    docs = documents(spark, [(1, "four"), (2, "four"), (3, "longer than ten"), (4, None)]).select("doc_id", "text").coalesce(1)
    found = map_texts(docs, "text", "together int", together, keep_text=True, slice_bytes=10)
    assert found.columns == ["doc_id", "text", "together"]
    assert by_id(found, "text", "together") == {1: ("four", 2), 2: ("four", 2), 3: ("longer than ten", 1), 4: (None, 1)}
    assert map_texts(docs, "text", "together int", together).columns == ["doc_id", "together"]
