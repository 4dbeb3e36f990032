"""The whole pipeline on small made-up tables with awkward columns and ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from storepulse.llm.common import stage
from storepulse.session import fresh_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, quality string, _row string, _copies int, id int"


def _tables(spark, rows: list[tuple]) -> str:
    folder = fresh_dir(spark, "test-corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int("%%" not in r[1]), 0, "clash") for r in rows if r[0] is not None and r[1]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, text string").write.parquet(f"{folder}/labels.parquet")
    return folder


def _documents() -> list[tuple]:
    rng, rows = random.Random(4), []
    prose = lambda n, end="": " ".join(f"w{rng.randrange(9000)}{end}" for _ in range(n))
    for i in range(60):
        rows.append((i, prose(40), "en", f"s{i % 3}", 1, "q", "r", 5, 6))
        rows.append((100 + i, prose(40, " %% || ##"), "en", f"s{i % 3}", 1, "q", "r", 5, 6))
    near = prose(80)
    # near copies that share an id, or have none
    rows += [(i, near + f" end{k}", "en", "s0", 1, "q", "r", 5, 6) for k, i in enumerate([500, 500, None, None, 501])]
    return rows + [(None, None, None, None, None, None, None, None, None), (700, "", "en", None, 0, "", "", 0, 0)]


def test_pipeline_on_awkward_columns_and_ids(spark):
    folder = _tables(spark, _documents())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(step(spark, docs, folder), "test-stage")
        assert docs.columns == columns, name
        texts = [r["text"] for r in docs.collect()]
        assert not any("%%" in t for t in texts if t), name
        if name == "n-gram Jaccard join":
            assert sum(" end" in t for t in texts if t) == 1
            assert len(texts) >= 55
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.count() > 0


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None, None, None, None)]])
def test_pipeline_without_usable_rows(spark, rows):
    assert corpus_pipeline.run(spark, _tables(spark, rows)).count() == 0
