"""Byte-pair encoding and decoding that shares the work of common word prefixes.

In byte-pair encoding, cutting a word's tokens at any token boundary gives the
tokens of that prefix.  So a prefix is described by its last token alone: the
rest are the tokens of what comes before it.  The distinct words of a batch
form a trie; a depth-first walk gives every node the one token that ends there
and that would not merge with the last token before it.  A prefix that many
words share is worked out once.  Walking the sorted words visits the trie in
depth-first order, with the states of the current path on a stack.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SEPARATORS = re.compile("[\x1c-\x1f]")
SPACES = regex.compile(r"\p{White_Space}+")
MOST_CHUNKS = 300_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class TailLengths(dict):
    """Lengths of the tokens that can end where a word's last three letters are these."""

    def __init__(self, tokens: Iterable[str], end: str):
        super().__init__()
        self.end = end
        self.by_tail: dict[str, set[int]] = {}
        for token in tokens:
            letters, mark = (token[:-len(end)], end) if end and token.endswith(end) else (token, "")
            self.by_tail.setdefault(letters[-3:] + mark, set()).add(len(letters))

    def __missing__(self, tail: str) -> list[int]:
        letters, mark = (tail[:-len(self.end)], self.end) if self.end and tail.endswith(self.end) else (tail, "")
        found = set().union(*(self.by_tail.get(letters[k:] + mark, ()) for k in range(len(letters))))
        self[tail] = sorted(found, reverse=True)
        return self[tail]


class WordTrieEncoder:
    """Encodes texts with a word-level BPE vocabulary in the tokenizers JSON format."""

    def __init__(self, spec: str):
        self.rules = Tokenizer.from_str(spec)
        spec = json.loads(spec)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.rank = {tuple(m) if isinstance(m, list) else tuple(m.split(" ")): k for k, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.letters = byte_letters()
        self.lengths = TailLengths(self.ids, self.end)
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end):
            token = token[:-len(self.end)]
            return [*token[:-1], token[-1] + self.end]
        return list(token)

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair encoding: merge the pair of the lowest rank until none is left."""
        while len(symbols) > 1:
            pairs = [self.rank.get(p, 1 << 60) for p in zip(symbols, symbols[1:])]
            best = min(pairs)
            if best == 1 << 60:
                break
            k = pairs.index(best)
            symbols = [*symbols[:k], symbols[k] + symbols[k + 1], *symbols[k + 2:]]
        return symbols

    def _fits(self, before: str, token: str) -> bool:
        """Whether ``token`` stands after the token ``before`` ("" at a word's start) unmerged."""
        joined = self._symbols(before) + self._symbols(token)
        fits = self.apart[before, token] = self._merged(joined) == [t for t in (before, token) if t]
        return fits

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words (in lower case) as little-endian unsigned 32-bit integers."""
        letters, vocabulary, apart, lengths, end = self.letters, self.ids, self.apart, self.lengths, self.end
        spelled = {word.encode().decode("latin-1").translate(letters): word for word in words}
        out, path, states = {}, "", [""]
        for word in sorted(spelled):
            size, shared = len(word), 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del states[min(shared, size - 1) + 1:]
            for stop in range(len(states), size + 1):  # the last letter takes the word's end with it
                suffix = end if stop == size else ""
                for length in lengths[word[stop - 3 if stop > 3 else 0:stop] + suffix]:
                    start = stop - length
                    if start < 0:
                        continue
                    token = word[start:stop] + suffix
                    if token in vocabulary:
                        pair = states[start], token
                        if apart[pair] if pair in apart else self._fits(*pair):
                            break
                else:
                    raise ValueError(f"the vocabulary can't spell {word[:stop]!r}")
                if stop < size:
                    states.append(token)
            ids = [vocabulary[token]]
            while start:
                token = states[start]
                ids.append(vocabulary[token])
                start -= len(token)
            ids.reverse()
            out[spelled[word]] = pack(f"<{len(ids)}I", *ids)
            path = word[:-1]
        return out

    def _split(self, text: str) -> list[str]:
        """White-space separated chunks, with special tokens on their own."""
        if "<|" in text or len(self.special) and self.specials.search(text):
            parts = self.specials.split(text)
            return [c for k, part in enumerate(parts) for c in ([part] if k % 2 else self._chunks(part))]
        return self._chunks(text)

    @staticmethod
    def _chunks(text: str) -> list[str]:
        if SEPARATORS.search(text):  # white space for str.split, but not for the vocabulary
            return [c for c in SPACES.split(text) if c]
        return text.split()

    def _words(self, chunk: str) -> list[str]:
        """The normalised words of a chunk.

        Which characters are letters, and their lower case, differs between Unicode
        versions for new ones; there the vocabulary's own rules decide.
        """
        if chunk.isascii():
            plain = chunk.lower()
            return [plain] if plain.isalpha() else self.words.findall(plain)
        if any(unicodedata.category(c) == "Cn" for c in chunk):
            plain = self.rules.normalizer.normalize_str(chunk)
            return [plain[a:b] for _, (a, b) in self.rules.pre_tokenizer.pre_tokenize_str(plain)]
        return self.words.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())

    def _learn(self, chunks: set[str]) -> None:
        split = {c: self._words(c) for c in chunks}
        self.known |= self.encode_words(set(chain.from_iterable(split.values())) - self.known.keys())
        for chunk, words in split.items():
            self.chunks[chunk] = b"".join(map(self.known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers."""
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks, self.known = {}, {}
        if len(self.apart) > 4 * MOST_CHUNKS:
            self.apart = {}
        split = [self._split(t) for t in texts]
        self.chunks |= {t: np.array([i], "<u4").tobytes() for t, i in self.special.items()}
        self._learn(set().union(*split) - self.chunks.keys())
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The token strings joined by spaces, as a vocabulary without a decoder prints them."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian unsigned 32-bit) and ``decoded`` of every row.

    Whole texts are encoded without added special tokens; special strings
    inside a text become their own ids.  A NULL text counts as empty: no ids
    and an empty decoded text.  Repeated rows and a NULL ``doc_id`` are kept.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        spec = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTrieEncoder(spec)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                doc_id, text = batch.slice(k, 500).columns
                ids = encoder.encode(text.fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")
