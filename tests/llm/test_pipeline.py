import pytest

import corpus_pipeline
from eventide.llm import jobs


def test_pipeline_filters_and_encodes(spark, tables):
    docs = jobs.read(spark, tables, "documents")
    benchmark = jobs.read(spark, tables, "benchmark").where("length(text) > 100").first()["text"]
    out = corpus_pipeline.run(spark, tables)
    assert out.columns == ["doc_id", "n_tokens", "tokens"]
    kept = docs.join(out.select("doc_id"), "doc_id", "left_semi")
    assert 0 < kept.count() == out.count() < docs.count()
    assert kept.where(kept["text"].contains(benchmark)).count() == 0


def test_every_stage_takes_odd_and_empty_tables(spark, tables, documents):
    odd = documents([(1, None), (2, ""), (2, ""), (None, "text without an id"), (3, "word " * 30_000)])
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, tables)
            assert docs.columns == odd.columns, name
        assert corpus_pipeline.encode(spark, docs, tables).count() <= 4


def test_near_duplicates_are_judged_by_text_whatever_their_ids(spark, documents):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("apple", "river", "stone", "cloud")]
    docs = documents([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[0]), (5, texts[2])])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == sorted(zip(texts, [9, None, 5, 7]))


def test_a_failed_run_goes_on_from_its_last_finished_stage(spark, tables, tmp_path, monkeypatch):
    calls = []

    def first(spark, docs, folder):
        calls.append("first")
        return docs.where("doc_id < 5")

    def second(spark, docs, folder):
        calls.append("second")
        if len(calls) == 2:
            raise RuntimeError("made up for the test")
        return docs.select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", first), ("second", second)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    found = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    assert calls == ["first", "second", "second"] and found and all(row["doc_id"] < 5 for row in found)
