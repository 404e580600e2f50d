"""Every stage of the corpus pipeline on small made-up tables with odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline

ITEM = "How many apples does the farmer sell if every one of the 12 boxes holds exactly 30 ripe ones"


@pytest.fixture
def folder(spark, tmp_path):
    def make(rows):
        docs = spark.createDataFrame([(i, t, "en", 0.5, [1]) for i, t in rows], "doc_id long, text string, lang string, score double, keys array<int>")
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        labels = [(i, int(not (t or "").startswith("BUY"))) for i, t in rows if i is not None and i < 200]
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return make


def test_an_empty_table_gives_an_empty_result(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
