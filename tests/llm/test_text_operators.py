"""Text operators on small made-up rows, against the tokenizer libraries and brute force."""

import os
import random
import textwrap

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import bpe, chat, language, licenses, minhash, mixing, neighbours, quality, simhash, token_counts

DOCS = "doc_id long, text string, lang string, row string, sentence string"  # the last two clash with internal names


def docs_of(spark, texts):
    return spark.createDataFrame([(k, t, "en", "x", "y") for k, t in enumerate(texts)], DOCS)


def odd_texts():
    rng = random.Random(5)
    letters = "abcdeABCéèçÀßΣσİı'sStTmM 0123½² ́\x1c\n\t!?.<|>—中文😀ﬁ"
    return ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(800)] + [
        "", " ", " a  b ", "a<|endoftext|>b", "x" * 2000, "the theatre " * 50]


def test_bpe_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, texts = Tokenizer.from_file(path), bpe.WordTrieEncoder(open(path, encoding="utf-8").read()), odd_texts()
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_every_letter_is_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0x21, 0xD800), *range(0xE000, 0x32400)])))
    text = " ".join(c + "a" for c in letters)
    own = bpe.WordTrieEncoder(open(path, encoding="utf-8").read()).encode([text])[0]
    assert len(letters) > 100_000 and np.frombuffer(own, "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_token_counts_equal_the_library_and_are_cached(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, texts = sentencepiece.SentencePieceProcessor(model_file=path), [*odd_texts(), None, "again", "again"]
    cache = str(tmp_path / "cache")
    for _ in range(2):  # the second run finds every digest
        counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(spark, docs_of(spark, texts), path, cache).collect()}
        assert counts == {k: len(library.encode(t or "")) for k, t in enumerate(texts)}
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})


def test_tree_groups_equal_brute_force():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6))]))
    labels = simhash.tree_groups(np.zeros(len(values)), values, 3)
    want = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    for _ in range(len(values)):
        want = np.where(near, want[None], len(values)).min(axis=1)
    assert (labels == want).all()


def test_near_duplicates_keep_the_smallest_id(spark):
    text = " ".join(f"word{k}" for k in range(400))
    docs = docs_of(spark, ["", text, text, text + " more", None, "quite another text of its own"])
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark, docs).collect()}
    assert groups == {0: 0, 4: 0, 1: 1, 2: 1, 3: 1, 5: 5}
    kept = simhash.drop_near_duplicates(spark, docs.union(docs))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 5]


def test_fingerprints_estimate_jaccard():
    words = [f"w{k}" for k in range(600)]
    a, b = " ".join(words[:500]), " ".join(words[100:])
    prints = minhash.fingerprints(pa.array([a, b, None, "", a.upper()]))
    assert prints[0] == prints[4] and prints[2] == prints[3]
    assert abs(minhash.likeness(prints[:1], prints[1:2])[0].as_py() - 396 / 596) < 0.15


def test_signature_classes_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one two", "One  two"]
    for group in range(12):  # copies with more and more words changed, down to a similarity near the threshold
        words = [f"g{group}w{k}" for k in range(200)]
        for changes in (0, 0, 1, 2, 4, 6, 9):
            edited = list(words)
            for k in rng.sample(range(200), changes):
                edited[k] = f"new{rng.random()}"
            texts.append(" ".join(edited))
    sets = [set(s) for s in minhash.shingle_sets(pa.array(texts)).to_pylist()]
    want = list(range(len(texts)))
    for _ in texts:
        want = [min(want[j] for j, b in enumerate(sets) if not (a | b) or len(a & b) >= 0.8 * len(a | b)) for a in sets]
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(spark, docs_of(spark, texts)).collect()}
    assert got == dict(enumerate(want))


def template_pairs(pairs):
    """Texts 2k and 2k + 1 have a similarity of 0.83; all others share a template and have 0.79."""
    words = lambda name, n: [f"{name}w{k}" for k in range(n)]
    return [" ".join(words("all", 180) + words(f"pair{k // 2}", 6) + words(f"own{k}", 18)) for k in range(2 * pairs)]


def test_pairs_are_found_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 20_000)  # several blocks
    got = {r["doc_id"]: r["class_id"] for r in minhash.near_duplicates(spark, docs_of(spark, template_pairs(400))).collect()}
    assert got == {k: k - k % 2 for k in range(800)}


def test_snapshots_collapse_into_the_longest_conversation(spark):
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "yes <|end|>"),
            (4, 0, "user", "ho"), (4, 0, "user", "ho"), (None, 7, None, None)]  # made-up turns
    out = {r["conv_id"]: r for r in chat.render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(out) == {2, 4, None} and out[2]["n_copies"] == 2 and out[4]["n_turns"] == 1
    assert out[2]["text"] == "<|user|>\nhi<|end|>\n<|assistant|>\nyes < |end|><|end|>\n"


def test_licences_are_found_in_order(spark):
    wrapped = licenses.SENTENCES["mpl2-form"].replace("subject to", "subject\nto") + ". " + licenses.SENTENCES["mpl2-copy"] + "."
    docs = docs_of(spark, ["Text.\nReleased under the MIT License.", wrapped, "no notice", None, ""])
    found = {(r["doc_id"], r["license"], r["n_sentences"]) for r in licenses.scan_licenses(docs).collect()}
    assert found == {(0, "MIT", 1), (1, "MPL-2.0", 2)}
    assert all(any(w in s.lower() for w in licenses.KEYWORDS) for s in licenses.SENTENCES.values())


def full_text(*names):
    return [licenses.SENTENCES[n] for n in names]


def test_licences_are_found_in_comments_and_lists(spark):
    grant, notice = full_text("mit-grant", "mit-notice")
    forms, source, binary = full_text("bsd-forms", "bsd-source", "bsd-binary")
    mit = [*textwrap.wrap(grant + ":", 70), "", *textwrap.wrap(notice + ".", 70)]
    bsd = [*textwrap.wrap(forms + ":", 70), *textwrap.wrap("1. " + source + ".", 70), *textwrap.wrap("2. " + binary + ".", 70)]
    bare = [*textwrap.wrap(forms + ":", 70), *textwrap.wrap("(a) " + source, 70), *textwrap.wrap("(b) " + binary, 70)]
    gpl = textwrap.wrap(". ".join(full_text("General 3 later", "gpl-hope", "General details")) + ".", 60)
    texts, want = [], set()
    for name, n, lines in (("MIT", 2, mit), ("BSD-2-Clause", 3, bsd), ("BSD-2-Clause", 3, bare), ("GPL-3.0-or-later", 3, gpl)):
        for mark in ("", "# ", " * ", "// ", "dnl "):
            want.add((len(texts), name, n))
            texts.append("\n".join((mark + line).rstrip() for line in ["Copyright 2020 Somebody", "", *lines, "", "code = 1"]))
    assert {tuple(r) for r in licenses.scan_licenses(docs_of(spark, texts)).collect()} == want


def test_licences_with_holders_programs_and_tags(spark):
    bsd = ". ".join(full_text("bsd-forms", "bsd-source", "bsd-binary")).replace("are met.", "are met:")
    tail = " may be used to endorse or promote products derived from this software without specific prior written permission."
    gnu = ("{0} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {1} Public\nLicense as published by the Free Software "
           "Foundation; either\nversion {2} of the License, or (at your option) any later version.\n\n{0} is distributed in the hope that it will be useful,\n"
           "but WITHOUT ANY WARRANTY; without even the implied warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU\n{1} Public License for more details.\n")
    cases = [
        (f"{bsd}. Neither the name of Google Inc. nor the names of its\ncontributors{tail}", {("BSD-3-Clause", 4)}),
        (f"{bsd}. Neither the name of the University nor the names of its contributors{tail}", {("BSD-3-Clause", 4)}),
        (gnu.format("This program", "General", "2"), {("GPL-2.0-or-later", 3)}),
        (gnu.format("This library", "Lesser General", "2.1"), {("LGPL-2.1-or-later", 3)}),
        (gnu.format("Some Tool", "Affero General", "3"), {("AGPL-3.0-or-later", 3)}),
        ("# SPDX-License-Identifier: mit\nx = 1", {("MIT", 1)}),
        ("/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR EPL-2.0 */", {("GPL-2.0-or-later", 1), ("EPL-2.0", 1)}),
    ]
    found = {(r["doc_id"], r["license"], r["n_sentences"]) for r in licenses.scan_licenses(docs_of(spark, [text for text, _ in cases])).collect()}
    assert found == {(k, *each) for k, (_, want) in enumerate(cases) for each in want}


def test_neighbours_find_nearly_all_and_ties_are_exact(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[300:340] = vectors[300]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(spark, table, table.where("vec_id % 100 = 0"), k=5, shard_rows=200).toPandas()
    hits = 0
    for query, part in got.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(np.lexsort((np.arange(600), distance))[:5]) & set(part.vec_id))
    assert hits >= 0.9 * 30 and got[got.query_id == 300].sort_values("rank").vec_id.tolist() == [301, 302, 303, 304, 305]


def test_mixture_thins_out_the_marked_domain(spark):
    texts = [f"plain text number {k}" + (" awful" if k % 4 == 0 else "") for k in range(800)] + [None, ""]
    labels = spark.createDataFrame([(k, "good" if k % 4 else "bad") for k in range(400)], "doc_id long, domain string")
    mixed = mixing.mix_documents(spark, docs_of(spark, texts), labels, {"good": 0.9, "bad": 0.1})
    kept = [r["doc_id"] for r in mixed.collect()]
    assert mixed.columns == DOCS.replace(" long", "").replace(" string", "").split(", ")
    assert {800, 801} <= set(kept)
    assert 20 < sum(k % 4 == 0 for k in kept if k < 800) < 120 and sum(k % 4 > 0 for k in kept if k < 800) >= 570


def test_repeated_rows_and_texts_without_spaces_are_weighed_once(spark):
    texts = [f"plain text number {k}" + (" awful" if k % 4 == 0 else "") for k in range(400)] + ["很多字" * 1000]
    labels = spark.createDataFrame([(k, "good" if k % 4 else "bad") for k in range(400)], "doc_id long, domain string")
    docs = docs_of(spark, texts)
    weights, priors = mixing.domain_weights(docs, labels, ["good", "bad"])
    once = {r.row: r for r in mixing.domain_posteriors(docs, weights, priors).collect()}
    thrice = mixing.domain_posteriors(docs.union(docs).union(docs), weights, priors).collect()
    assert len(thrice) == len(once) == 401 and max(r.n_tokens for r in thrice) == 2250
    for r in thrice:
        assert r.n_rows == 3 and r.n_tokens == once[r.row].n_tokens and abs(r.p1 - once[r.row].p1) < 1e-9


def test_mixture_repeats_a_rare_domain_up_to_its_target(spark):
    texts = [f"plain text number {k}" + (" awful nasty vile" if k % 50 == 0 else "") for k in range(2000)]
    labels = spark.createDataFrame([(k, "good" if k % 50 else "bad") for k in range(2000)], "doc_id long, domain string")
    rates = mixing.mixing_rates(spark, docs_of(spark, texts), labels, {"good": 0.8, "bad": 0.2}).toPandas()
    tokens = rates.n_tokens * rates.rate
    assert abs((tokens * rates.p1).sum() / tokens.sum() - 0.2) < 0.005
    capped, misses = mixing.fit_rates(spark.createDataFrame(rates[["n_tokens", "p0", "p1"]]), [0.8, 0.2], most=2.0)
    assert misses[1] < -0.1


def test_letters_beyond_the_basic_plane_count():
    texts = ["𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂", "𞤀𞤣𞤤𞤢𞤥", "𠀀𠀁𠀂", "𝐚𝐛𝐜", "😀 123"]
    assert language.Profiles().bundle(texts).any(axis=1).tolist() == [True] * 4 + [False]


def test_profiles_equal_a_sum_over_trigrams(monkeypatch):
    monkeypatch.setattr(language, "SLAB", 7)
    monkeypatch.setattr(language, "BLOCK_CHARS", 50)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcdeé ABC.1" if k % 2 else [chr(c) for c in range(0x4E00, 0x4F00)], k=rng.randint(0, 120))) for k in range(20)]
    for text, found in zip(texts, language.Profiles().bundle(texts)):
        points = [ord(c) if c.isalpha() else 0 for c in f"  {text.lower()} "]
        grams = [a << 42 | b << 21 | c for a, b, c in zip(points, points[1:], points[2:]) if b]
        want = sum((language._gram_vectors(np.array([g], np.uint64))[0] for g in grams), np.zeros(language.SIZE))
        assert np.array_equal(found, want)
    own = language._gram_vectors(np.array([a << 42 | b << 21 | 99 for a in range(97, 107) for b in range(0x4E00, 0x4E0A)], np.uint64))
    assert np.abs(own @ own.T - language.SIZE * np.eye(100)).max() < 150  # every letter and place counts


def test_languages_and_quality_are_learned(spark):
    rng = random.Random(1)
    make = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    texts = [make(["the", "ing", "er"]) if k % 2 else make(["ção", "um", "ez"]) for k in range(200)]
    docs = docs_of(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("pt"))
    names, prototypes = language.learn_prototypes(docs)
    found = docs.union(docs_of(spark, [None, "123 !"])).select("lang", "text", language.language_column(F.col("text"), names, prototypes).alias("p")).collect()
    assert all(r["p"]["lang"] == r["lang"] for r in found[:200]) and [r["p"]["lang"] for r in found[200:]] == ["und"] * 2
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit_quality(spark, docs, labels)
    scores = docs.select("doc_id", quality.quality_column(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r["s"] > 0.5) == bool(r["doc_id"] % 2) for r in scores]) > 0.95
    assert quality.fit_quality(spark, docs.limit(0), labels) is None


def test_words_of_unlabelled_texts_have_vectors(spark):
    docs = docs_of(spark, ["good plain words", "bad poor words", "unlabelled zebra text"])
    model = quality.fit_quality(spark, docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    assert quality.pooled(pa.array(["zebra"]), model.words).any()


@pytest.mark.parametrize("run", [
    lambda s, d: simhash.near_duplicates(s, d), lambda s, d: minhash.near_duplicates(s, d), lambda s, d: licenses.scan_licenses(d),
    lambda s, d: bpe.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    lambda s, d: mixing.mix_documents(s, d, s.createDataFrame([], "doc_id long, domain string"), {"a": 1.0, "b": 1.0}),
    lambda s, d: d.select(language.language_column(F.col("text"), *language.learn_prototypes(d)))])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark, docs_of(spark, ["x"]).limit(0)).count() == 0
