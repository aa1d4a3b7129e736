"""Jobs over a stored ``documents`` table, and the whole pipeline, on texts made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
from claimwise.llm import queries


@pytest.fixture
def single_bytes(tmp_path, monkeypatch):
    """A tokenizer folder whose ranks know single bytes only, so that ids are the bytes themselves."""
    ranks = "".join(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    (tmp_path / "byte_bpe_50k.tiktoken").write_text(ranks)
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))


def folder_of(spark, path, rows, schema="doc_id long, text string"):
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_token_id_digests(spark, tmp_path, single_bytes):
    texts = {1: "two words", 2: None, 3: "", 4: "naïve\n\n 🙂 "}
    folder = folder_of(spark, tmp_path / "corpus", list(texts.items()))
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.corpus_token_ids(spark, folder).collect()}
    data = {key: (text or "").encode() for key, text in texts.items()}
    assert found == {key: (len(b), hashlib.sha256(np.frombuffer(b, "u1").astype("<u4").tobytes()).hexdigest(),
                           hashlib.sha256(b).hexdigest()) for key, b in data.items()}


def test_shards_are_near_equal_and_gapless(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, "x" * draw.randrange(400, 1200)) for i in range(4000)]
    placed = queries.corpus_shards(spark, folder_of(spark, tmp_path, rows)).collect()
    shards = {}
    for r in placed:
        assert r.law == "bytes" and r.grown_shard is None and r["size"] == len(rows[r.doc_id][1]) + 16
        shards.setdefault(r.shard, []).append(r)
    sizes = [sum(r["size"] for r in members) for members in shards.values()]
    assert set(shards) == set(range(40)) and max(sizes) < 1.02 * min(sizes)
    assert all(sorted(r.slot for r in m) == list(range(len(m))) for m in shards.values())


CLASHING = "doc_id long, text string, lang string, _id string, _digest string, _language string, _share double"


def pipeline_folder(spark, path, rows):
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(20)))], "item_id int, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return folder_of(spark, path, rows, CLASHING)
