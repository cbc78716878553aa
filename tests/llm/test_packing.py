"""Packed windows hold every token once, without padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(6)
    letters = "abcdeABCéèçÀßΣσİı'sStTmM 0123½² ́\x1c\x00\n\t!?.<|>—中文😀ﬁÅ͸"
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(1500)] + [
        None, "", " ", "a<|endoftext|>b", "x" * 3000, "Don't, it's 5! 'S'", "the theatre " * 9000]


def test_chunks_equal_the_library(monkeypatch):
    library = Tokenizer.from_file(PATH)
    monkeypatch.setattr(packing, "SEGMENT", 500)
    monkeypatch.setattr(packing, "MOST_CHUNKS", 1000)
    own = packing.ChunkIds(open(PATH, encoding="utf-8").read())
    for text in odd_texts():
        assert np.frombuffer(own.encode(text or ""), "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_every_token_lies_in_one_full_window(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(k if k else None, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, ids string, window int").repartition(3)
    rows = packing.pack_documents(docs, PATH, end_id=2, block_tokens=20_000, step_tokens=10_000).collect()
    library, pieces, windows, steps = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list), defaultdict(set)
    for r in rows:
        pieces[r.doc_id or 0].append(r)
        windows[r.sequence_id].append(r)
        steps[r.step_id].add((r.sequence_id, r.window))
    for k, text in enumerate(texts):
        whole = sorted(pieces[k], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in whole), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in whole] == np.cumsum([0] + [r.length for r in whole])[:-1].tolist() and {r.doc_tokens for r in whole} == {len(ids)}
    for window in windows.values():
        window.sort(key=lambda r: r.offset)
        assert [r.offset for r in window] == np.cumsum([0] + [r.length for r in window])[:-1].tolist()
        size = sum(r.length for r in window)
        assert size == window[0].window <= 4096 and size & (size - 1) == 0
    assert max(sum(w for _, w in s) for s in steps.values()) < 20_000


def test_short_documents_fill_the_gaps_of_long_ones():
    windows = packing.pack_windows([3000, 1096, 1500, 548, 9000, 300, 212])
    as_sets = [{(p.document, p.length) for p in w} for w in windows]
    assert as_sets[:5] == [{(4, 4096)}, {(4, 4096)}, {(0, 3000), (1, 1096)}, {(2, 1500), (3, 548)}, {(4, 808), (6, 212), (5, 4)}]
    assert sum(p.length for w in windows for p in w) == 3000 + 1096 + 1500 + 548 + 9000 + 300 + 212


def test_an_empty_table_packs_to_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH, end_id=2).count() == 0
