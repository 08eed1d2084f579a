"""The stages from raw documents to packed sequences, over a small table."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, tiny_dir, odd_dir):
    for folder in (tiny_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        kept, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
            docs = corpus_pipeline.materialize(stage(spark, docs, folder), f"stage-{number}")
            found = [r.doc_id for r in docs.select("doc_id").collect()]
            assert docs.columns == columns and len(found) == len(set(found))
            assert set(found) <= kept
            kept = set(found)
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert {r.doc_id for r in packed.select("doc_id").collect()} == kept


def test_repeated_and_missing_ids(spark, tiny_dir):
    """Rows without an id, or with another row's id, are documents like any other."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    words = [[f"{name}{i}" for i in range(60)] for name in ("red", "blue", "green", "grey")]
    passage = [f"shared{i}" for i in range(40)]
    texts = [" ".join(w) for w in words]
    rows = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, None), (2, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x") for i, t in rows], schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted([*texts, ""])

    both = [(None, " ".join(words[0] + passage)), (None, " ".join(passage + words[1])), (1, texts[2]), (1, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t), "x") for i, t in both], schema)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, tiny_dir)
    assert cut.columns == docs.columns
    assert sorted((r.text, r.n_chars) for r in cut.collect()) == sorted((t, len(t)) for t in texts)
