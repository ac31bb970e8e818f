import os

import pytest

import corpus_pipeline
from lakeshore.llm import (
    languages,
    quality_rules,
)

from .corpus import documents, folder


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return folder(
        tmp_path_factory.mktemp("empty"),
        documents=documents(spark, []),
        benchmark=spark.createDataFrame([], "item_id long, text string"),
        labels=spark.createDataFrame([], "doc_id long, quality int, toxic int"),
    )


def test_stages_keep_clean_documents(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = corpus_pipeline.run(spark, root)
    assert found.columns == [*docs.columns, "ids", "decoded"]
    assert 0.2 * docs.count() < found.count() < docs.count()
    assert found.groupBy("doc_id").count().where("count > 1").count() == 0
    assert min(len(r["text"].split()) for r in found.select("text").collect()) >= quality_rules.MIN_WORDS
