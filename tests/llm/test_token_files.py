import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from callflow.llm import jobs, token_files
from callflow.session import work_path
from support import table_dir


def ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_files_give_back_the_tokenizer_s_ids(spark):
    folder = table_dir("sf0.01")
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    start = 0
    rows = {r.doc_id: r for r in jobs.token_ids(spark, folder).collect()}
    docs = sorted(spark.read.parquet(f"{folder}/documents.parquet").collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(docs)
    for d in docs:
        want = np.array(ids(tokenizer, d.text), dtype="<u4")
        r = rows[d.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), zlib.crc32(want.tobytes())), d.doc_id
        start += len(want)


@pytest.mark.parametrize("text", [
    "it's DON'T they'll x''s foo.'s", "“Quoted”. naïve’s – a-b", "İstanbul ÀÉ Áb é", "<|endoftext|> a <|startoftext|>",
    "ΣΑΣ. ß ẞ ﬁ Ǆ", "12ab34 3.14,15", "\x1ca\x1d\x85b c d", "日本語 👍🏽x", "", "a.̸b Ł$$$ %%%", "ʼn ŉ’s l'été"])
def test_words_alone_give_the_ids_of_the_text(text):
    encoder = token_files.Encoder(jobs.tokenizer_path())
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text.encode()), dtype=f"<u{encoder.width}").tolist() == want


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 9], [1] * 300, [2 ** k for k in range(40)], [0, 0]])
def test_huffman_round_trip(counts):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts)
    assert lengths.max() <= token_files.MOST_BITS
    used = np.flatnonzero(counts)
    stream = np.random.default_rng(1).choice(used, 3000) if len(used) else np.zeros(0, dtype=np.int64)
    bits, checkpoints = token_files.pack(stream, token_files.canonical_codes(lengths), lengths)
    back = token_files.unpack(bits, checkpoints, len(stream), token_files.decoding_table(lengths))
    assert (back == stream).all()


def test_lengths_are_optimal():
    import heapq

    counts = np.random.default_rng(2).integers(1, 1000, 200)
    heap, total = list(map(int, counts)), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        a = heapq.heappop(heap) + heapq.heappop(heap)
        total += a
        heapq.heappush(heap, a)
    assert int((token_files.code_lengths(counts).astype(int) * counts).sum()) == total


def test_odd_rows_and_small_blocks(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 5)
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    path = work_path(spark, "test-tokens")
    token_files.write_token_files(odd_docs, path, jobs.tokenizer_path())
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    docs = odd_docs.collect()
    assert [r.id for r in rows] == sorted((d.doc_id for d in docs), key=lambda i: (i is not None, i))
    texts = {d.doc_id: d.text for d in docs}
    assert all(np.frombuffer(r.tokens, dtype="<u4").tolist() == ids(tokenizer, texts[r.id]) for r in rows)
    assert [r.start for r in rows] == np.cumsum([0, *[r.n_tokens for r in rows]])[:-1].tolist()
    assert spark.read.parquet(f"{path}/blocks").count() > 3
    empty = work_path(spark, "test-tokens")
    token_files.write_token_files(no_docs, empty, jobs.tokenizer_path())
    assert token_files.read_token_files(spark, empty).count() == 0
    assert os.path.basename(jobs.tokenizer_path()) == jobs.TOKENIZER


def test_each_distinct_word_is_tokenized_once_and_together(monkeypatch):
    monkeypatch.setattr(token_files, "KEPT_WORDS", 10)
    encoder = token_files.Encoder(jobs.tokenizer_path())
    model, calls = encoder.model, []

    class Counted:
        def encode_batch_fast(self, found):
            calls.append(found)
            return model.encode_batch_fast(found)

    encoder.model = Counted()
    texts = ["Été river, river! x1 été%", None, " ", "ÿ ß " * 3, "It's <|endoftext|> Straße", " ".join(f"{a}{b}q" for a in "abcdeé" for b in "xyzü")]
    for _ in range(2):
        got = encoder.encode_all(pa.array(texts), b"\1\0")
        assert [np.frombuffer(g, dtype="<u2").tolist() for g in got.to_pylist()] == [ids(encoder.tokenizer, t) for t in texts]
    assert len(calls) == 1
