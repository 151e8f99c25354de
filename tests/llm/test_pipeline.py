"""Every stage of the corpus pipeline on odd rows, and what each one removes."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.test_edges import CLASH, ROWS

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Labels and a benchmark made up for the test.
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (6, 0, 1), (7, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    passage = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name", STAGES)
def test_stage_takes_odd_rows(spark, folder, name):
    odd = spark.createDataFrame(ROWS, CLASH)
    kept = STAGES[name](spark, odd, folder)
    assert name == "tokens" or kept.columns == odd.columns
    assert {str(r.doc_id) for r in kept.collect()} <= {str(row[0]) for row in ROWS}
    assert STAGES[name](spark, odd.limit(0), folder).count() == 0


def test_one_of_all_equal_texts_stays_whatever_the_ids(spark, folder):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, "other words"), (3, None)], "doc_id long, text string")
    assert sorted(str(r.text) for r in STAGES["near duplicates"](spark, docs, folder).collect()) == ["None", text, "other words"]


def test_near_copies_and_benchmark_passages_go(spark, folder):
    pick = random.Random(7)
    originals = [[f"w{pick.randrange(5000)}" for _ in range(300)] for _ in range(40)]
    copies = [[*words[:150], "changed", *words[151:]] for words in originals]
    texts = [(i, " ".join(words)) for i, words in enumerate(originals + copies)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert STAGES["near duplicates"](spark, docs, folder).count() == 40
    passage = " ".join(f"question{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"see {passage} here"), (2, "a clean text")], "doc_id long, text string")
    assert [r.doc_id for r in STAGES["decontamination"](spark, docs, folder).collect()] == [2]
