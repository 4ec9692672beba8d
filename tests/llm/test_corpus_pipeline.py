"""All stages of the pipeline over documents with repeated rows, reused and NULL ids."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, rows):
    docs = [(doc_id, text, "en", source, len(text or "")) for doc_id, text, source in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_one_copy_of_each_text_is_packed(spark, tmp_path):
    chance = random.Random(6)
    text = [" ".join(f"w{chance.randrange(9999)}" for _ in range(60)) for _ in range(6)]
    rows = [(1, text[0], "a")] * 5 + [(2, text[0].upper(), "a"), (None, text[1], "b"), (None, text[1], "b"), (None, text[2], "b"), (3, text[1], None),
            (4, text[3], "a"), (4, text[4], "a"), (5, text[4] + " more", "a"), (4, text[5], "a"), (6, None, "a"), (7, "", "a")]
    written(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    distinct = corpus_pipeline.different_documents(spark, docs, str(tmp_path))
    assert distinct.columns == docs.columns
    assert sorted((row.doc_id or 0, (row.text or "").lower()) for row in distinct.collect()) == sorted(
        [(2, text[0]), (3, text[1]), (0, text[2]), (4, text[3]), (4, text[4]), (5, text[4] + " more"), (4, text[5]), (7, "")])
    different = corpus_pipeline.dissimilar_documents(spark, docs, str(tmp_path))
    assert sorted((row.doc_id or 0, (row.text or "").lower()) for row in different.collect()) == sorted(
        [(1, text[0]), (3, text[1]), (0, text[2]), (4, text[3]), (4, text[4]), (4, text[5]), (6, "")])
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sum(packed["length"]) == sum(len(np.frombuffer(ids, "<u4")) for ids in packed["ids"])


def test_an_empty_corpus(spark, tmp_path):
    written(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
