"""Packing documents into training windows of several lengths.

A document's tokens go to the shortest window length (tier) that holds them;
longer documents first fill whole windows of the greatest length.  Each tier is
packed in turn, from the longest: a document of the tier opens a window, and
documents of this and shorter tiers fill what it leaves, the longest that fits
first.  The last gap takes the beginning of a document whose rest is packed
later.  So every window is full, and windows need no padding.  Windows are then
dealt to training steps with about the same number of tokens each.

All this happens within blocks of neighbouring documents, in the task that
encodes them: tokens are never shuffled, and memory is bounded by the block.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from heapq import heapify, heapreplace
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.bpe import byte_letters

TIERS = (512, 1024, 2048, 4096)
BLOCK_TOKENS = 2_000_000
STEP_TOKENS = 64 * 4096
MOST_CHUNKS = 400_000
SEGMENT = 1_000_000
SPACE = regex.compile(r"\p{White_Space}")
SPACES = regex.compile(r"\p{White_Space}+")
CONTROL = regex.compile("[\x1c-\x1f]")
COMMON = "ɐ"  # letters below it are the same in every Unicode version, and composed


class ChunkIds(dict):
    """Token ids of chunks between white space, as little-endian unsigned 32-bit integers.

    The tokenizer splits and merges within such chunks only, so each distinct one
    is encoded once.  In chunks of common letters, words are split here and only
    merged by the library; others, and those with special tokens, go to it whole.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.model, self.letters = self.library.model, byte_letters()
        split = next(p for p in json.loads(spec)["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))

    def __missing__(self, chunk: str) -> bytes:
        if len(chunk) > 100 or max(chunk) >= COMMON or "<|" in chunk:
            found = self._packed(self.library.encode(chunk, add_special_tokens=False).ids)
        else:
            plain = chunk.lower()
            words = [plain] if plain.isalpha() else self.words.findall(plain)
            found = self._word(plain) if words == [chunk] else b"".join(map(self.__getitem__, words))
        self[chunk] = found
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def _word(self, word: str) -> bytes:
        if not word.isascii() or not word.isprintable():
            word = word.encode().decode("latin-1").translate(self.letters)
        return self._packed([t.id for t in self.model.tokenize(word)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, a segment of about a million characters at a time."""
        parts, start = [], 0
        while start < len(text):
            cut = SPACE.search(text, start + SEGMENT)
            stop = cut.start() if cut else len(text)
            part = text[start:stop]
            chunks = filter(None, SPACES.split(part)) if CONTROL.search(part) else part.split()  # str.split also splits at separators
            parts.append(b"".join(map(self.__getitem__, chunks)))
            start = stop
            if len(self) > MOST_CHUNKS:
                self.clear()
        return b"".join(parts)


_known: dict[str, ChunkIds] = {}


def chunk_ids(spec: str) -> ChunkIds:
    """The encoder of a vocabulary, kept for the next task of the same worker."""
    if spec not in _known:
        _known.clear()
        _known[spec] = ChunkIds(spec)
    return _known[spec]


class Piece(NamedTuple):
    document: int
    start: int
    length: int


class Stock:
    """Pieces by length, to take the longest one up to a given length."""

    def __init__(self) -> None:
        self.held: dict[int, list[Piece]] = {}
        self.lengths = 0  # bit n is set if there is a piece of length n

    def put(self, piece: Piece) -> None:
        self.held.setdefault(piece.length, []).append(piece)
        self.lengths |= 1 << piece.length

    def take(self, most: int) -> Piece | None:
        length = (self.lengths & ((1 << most + 1) - 1)).bit_length() - 1
        if length < 0:
            return None
        piece = self.held[length].pop()
        if not self.held[length]:
            self.lengths ^= 1 << length
        return piece

    def take_start(self, length: int) -> Piece | None:
        """The first ``length`` tokens of the longest piece; the rest goes back."""
        piece = self.take(self.lengths.bit_length() - 1) if self.lengths else None
        if piece:
            self.put(Piece(piece.document, piece.start + length, piece.length - length))
            piece = piece._replace(length=length)
        return piece


def _cut(pieces: list[Piece], sizes: list[int]) -> Iterator[list[Piece]]:
    """Cut consecutive pieces into windows of the given sizes, which add up to their length."""
    pieces = pieces[::-1]
    for size in sizes:
        window = []
        while size:
            piece = pieces.pop()
            if piece.length > size:
                pieces.append(Piece(piece.document, piece.start + size, piece.length - size))
                piece = piece._replace(length=size)
            window.append(piece)
            size -= piece.length
        yield window


def pack_windows(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Full windows, each a list of pieces, over documents of the given lengths.

    The greatest tier's windows come first.  The tokens left at the end, less
    than one window, fill one window per power of two in their number.
    """
    longest, stock, windows = tiers[-1], Stock(), []
    for document, length in enumerate(lengths):
        whole = length - length % longest
        windows += [[Piece(document, start, longest)] for start in range(0, whole, longest)]
        if length > whole:
            stock.put(Piece(document, whole, length - whole))
    for shorter, tier in zip((*tiers[-2::-1], 0), tiers[::-1]):
        while stock.lengths.bit_length() - 1 > shorter:
            window, gap = [], tier
            while gap:
                piece = stock.take(gap) or stock.take_start(gap)
                if piece is None:
                    break
                window.append(piece)
                gap -= piece.length
            filled = tier - gap
            windows += _cut(window, [1 << k for k in range(filled.bit_length() - 1, -1, -1) if filled >> k & 1])
    return windows


def deal_steps(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A training step for each window: the longest first, always to the step with the fewest tokens."""
    steps = [(0, k) for k in range(max(1, round(sum(sizes) / step_tokens)))]
    heapify(steps)
    dealt = [0] * len(sizes)
    for window in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        tokens, step = steps[0]
        dealt[window] = step
        heapreplace(steps, (tokens + sizes[window], step))
    return dealt


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_id"]


def pack_documents(docs: DataFrame, vocabulary_path: str, end_id: int, tiers: tuple[int, ...] = TIERS,
                   block_tokens: int = BLOCK_TOKENS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a window.

    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``
    (the window), ``offset`` in it, ``window`` (its length) and ``step_id``.  Every
    document ends with ``end_id``, so a NULL or empty text has one token.  Repeated
    rows are packed each, and a NULL ``doc_id`` is kept.  ``tiers`` are powers of
    two in ascending order.  An empty table gives an empty result.
    """
    end = array("I", [end_id]).tobytes()
    with open(vocabulary_path, encoding="utf-8") as file:
        spec = file.read()

    def packed(doc_ids: list, tokens: list[bytes], windows_before: int, steps_before: int) -> tuple[pa.RecordBatch, int, int]:
        windows = pack_windows([len(t) // 4 for t in tokens], tiers)
        sizes = [sum(p.length for p in w) for w in windows]
        steps = deal_steps(sizes, step_tokens)
        rows = []
        for k, window in enumerate(windows):
            offset = 0
            for d, start, length in window:
                rows.append((doc_ids[d], start, length, tokens[d][4 * start:4 * (start + length)], len(tokens[d]) // 4,
                             windows_before + k, offset, sizes[k], steps_before + steps[k]))
                offset += length
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, NAMES), windows_before + len(windows), steps_before + max(steps) + 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_ids(spec)
        doc_ids, tokens, held, windows, steps = [], [], 0, 0, 0
        for batch in batches:
            types[0] = batch.schema.field(0).type
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                tokens.append(encoder.encode(text.as_py() or "") + end)
                held += len(tokens[-1]) // 4
                if held >= block_tokens:
                    out, windows, steps = packed(doc_ids, tokens, windows, steps)
                    yield out
                    doc_ids, tokens, held = [], [], 0
        if tokens:
            yield packed(doc_ids, tokens, windows, steps)[0]

    pieces = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_id long")
    task = F.shiftleft(F.spark_partition_id().cast("long"), 40)  # numbers are counted within tasks
    return pieces.withColumns({"sequence_id": F.col("sequence_id") + task, "step_id": F.col("step_id") + task})
