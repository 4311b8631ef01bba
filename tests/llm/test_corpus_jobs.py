"""The corpus jobs' columns and the pipeline's stages against plain versions.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from monthcast.llm import jobs


def documents(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def fold(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def tokenizer(name):
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_digests(spark, odd_dir):
    texts, words = documents(spark, odd_dir), tokenizer("word_bpe_49k.json")
    rows = jobs.token_round_trip(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = words.encode(texts[r.doc_id], add_special_tokens=False).ids
        decoded = words.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_stored_token_places(spark, odd_dir):
    texts, pieces, start = documents(spark, odd_dir), tokenizer("byte_bpe_50k.json"), 0
    rows = {r.doc_id: r for r in jobs.stored_tokens(spark, odd_dir).collect()}
    assert rows.keys() == texts.keys()
    for doc_id in sorted(texts):
        ids = [*pieces.encode(texts[doc_id], add_special_tokens=False).ids, 0]
        r = rows[doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_folds_and_bounds_of_scores(spark, sf_small):
    texts = documents(spark, sf_small)
    toxic = jobs.toxicity_scores(spark, sf_small).collect()
    assert {r.doc_id for r in toxic} == texts.keys()
    for r in toxic:
        assert r.held_out == (fold(r.doc_id, 3) == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    learnt = sum(len(w) + 1 for i, w in words.items() if fold(i, 7) != 2)
    for r in jobs.text_log_probabilities(spark, sf_small).collect():
        assert r.held_out == (fold(r.doc_id, 7) == 2)
        assert (r.n_tokens, r.train_tokens) == (len(words[r.doc_id]) + 1, learnt)
        assert r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens


@pytest.fixture
def corpus(spark, tmp_path):
    """A benchmark passage, copies, and odd texts, with labels for toxicity."""
    story = " ".join(f"word{i}" for i in range(60))
    passage = " ".join(f"question{i}" for i in range(15))
    texts = {1: None, 2: "", 3: story, 4: story, 5: f"before {passage} after", 6: "a short clean note", 7: None}
    texts |= {100 + i: f"awful hateful insult number {i} awful hateful insult" for i in range(40)}
    texts |= {200 + i: f"pleasant garden report {i * 7919} flower{i} tree{i} river{i}" for i in range(40)}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i < 200)) for i in texts if i >= 100]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [("b1", passage), ("b2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_stages_drop_what_they_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = lambda name: {r.doc_id for r in stages[name](spark, docs, corpus).collect()}
    everything = {r.doc_id for r in docs.collect()}
    assert kept("toxicity") == {i for i in everything if not 100 <= i < 200}
    unique = kept("near duplicates")
    assert len(unique & {3, 4}) == 1 and {1, 2, 5, 6, 7} <= unique
    assert kept("benchmark decontamination") == everything - {5}
    assert kept("personal data") == everything
    for name in list(stages)[:-1]:
        assert stages[name](spark, docs, corpus).columns == docs.columns
        assert stages[name](spark, docs.limit(0), corpus).count() == 0


def test_pipeline_runs_all_stages(spark, corpus):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert {1, 2, 6, 7} <= rows.keys() and 5 not in rows and len({3, 4} & rows.keys()) == 1
    assert not any(100 <= i < 200 for i in rows)
    assert rows[6].decoded_text and rows[1].token_ids == b""
