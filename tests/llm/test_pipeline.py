"""The whole corpus pipeline on a small folder of made-up tables."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.helpers import SCHEMA, prose


def save(spark, folder: str, rows: list[tuple]) -> str:
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'mine' as kept", "doc_id * 2 as n_removed", "7 as n_lines", "array(1) as measures")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_pipeline_keeps_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(21)
    words = "один быстрый лист падает на тихую воду где старый мост видит новый день и река несёт его далеко мимо сада".split()
    texts = {k: prose(rng, 90).replace("\n", " ") for k in range(12)}
    texts[20] = " ".join(words + words[::-1])  # a language without stop words here
    texts[21], item = texts[3].title(), prose(rng, 50).replace("\n", " ")
    texts[22] = f"{prose(rng, 40)} {item} {prose(rng, 40)}"
    texts[23], texts[24], texts[25] = "too short", None, ""
    rows = [(k, text, "ru" if k == 20 else "en", f"src{k % 2}", 0) for k, text in texts.items()]
    folder = save(spark, scratch, rows)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(12), 20}
    assert all((r.text, r.kept, r.n_removed, r.n_lines, r.measures, r.n_chars) == (texts[k], "mine", 2 * k, 7, [1], len(texts[k])) for k, r in kept.items())
    mixed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mixed.collect()} <= set(kept) and {"kept", "n_removed", "n_lines", "measures"} <= set(mixed.columns)


def test_pipeline_on_empty_tables(spark, scratch):
    folder = save(spark, scratch, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
