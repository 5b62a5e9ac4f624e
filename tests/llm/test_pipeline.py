"""What each stage of the corpus pipeline leaves, on the given documents."""

import re

import corpus_pipeline
from martlane.llm.staging import staged


def _plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, staged(stage(spark, docs, sf0001), "test")
        results[name] = docs.collect()
        assert name == "packing" or docs.columns == before.columns
    good, distinct, dissimilar, mixed, packed = results.values()
    assert 0 < len(good) < 200
    assert sorted({_plain(r.text) for r in good}) == sorted(_plain(r.text) for r in distinct)
    assert {r.doc_id for r in dissimilar} < {r.doc_id for r in distinct}
    texts = {r.doc_id: " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in dissimilar}
    assert mixed and all(" ".join(r.text.split()) in texts[r.doc_id] for r in mixed)
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed}
