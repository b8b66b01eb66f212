"""The jobs over whole stored tables return what they promise for every row."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from test_duplicates import slow_fingerprint

from keyflow.llm.decontamination import benchmark_leaks
from keyflow.llm.embeddings import embedding_groups
from keyflow.llm.line_dedup import deduplicated_lines
from keyflow.llm.repeats import document_repeats
from keyflow.llm.sharding import document_shards
from keyflow.llm.simhash import document_fingerprints


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_fingerprints(spark, folder, texts):
    rows = {r.doc_id: r for r in document_fingerprints(spark, folder).collect()}
    assert {i: r.fingerprint for i, r in rows.items()} == {i: f"{slow_fingerprint(t):016x}" for i, t in texts.items()}
    for a in rows.values():
        close = [b.component_id for b in rows.values() if (int(a.fingerprint, 16) ^ int(b.fingerprint, 16)).bit_count() <= 3]
        assert set(close) == {a.component_id} and a.component_id <= a.doc_id


def test_shards(spark, folder, texts):
    rows, slots = document_shards(spark, folder).collect(), defaultdict(list)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.law, r.grown_shard) == (len(raw) + 16, "rows", None)
        assert r.text_crc32 == (None if texts[r.doc_id] is None else zlib.crc32(raw))
        slots[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(texts) and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_embeddings(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    vectors = np.array([r.embedding for r in table], float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (vectors @ vectors.T >= 0.95).sum(1) - 1
    got = embedding_groups(spark, folder).orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == [r.vec_id for r in table]
    found = np.array([r.n_links for r in got])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_passages_lines_and_leaks(spark, folder, texts):
    for r in document_repeats(spark, folder).collect():
        passage = " ".join(texts[r.doc_id].split()[r.begin : r.begin + 50]).lower()
        assert r.end - r.begin >= 50 and passage in " ".join(texts[r.first_doc].split()).lower()
    lines = {r.doc_id: r for r in deduplicated_lines(spark, folder).collect()}
    assert set(lines) == set(texts)
    for i, r in lines.items():
        assert (r.text == texts[i]) if not r.lines_removed else len(r.text) < len(texts[i])
    items = {r.item_id for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    leaks = benchmark_leaks(spark, folder).collect()
    assert leaks and all(r.item_id in items and r.doc_id in texts and r.shared >= 0.8 * r.shingles for r in leaks)
