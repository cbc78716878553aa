"""Language identification with high-dimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place; a text is the sum of its
trigrams' vectors, and a language prototype is the sum over its texts.  A text
gets the language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import mix

UNDETERMINED = "und"
SIZE = 512
WORDS = SIZE // 64
BLOCK_CHARS = 400_000
BLOCK_TEXTS = 256
SLAB = 2048  # trigrams whose vectors are held at once
IS_LETTER = np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _letter_bits(letters: np.ndarray, shift: int) -> np.ndarray:
    """512 random bits of each letter, a set bit for -1, permuted by its place in the trigram."""
    return np.roll(mix(letters[:, None] * np.uint64(WORDS) + np.arange(7_919, 7_919 + WORDS, dtype=np.uint64)), shift, axis=1)


def _gram_vectors(grams: np.ndarray) -> np.ndarray:
    """Vectors of trigrams, each three code points of 21 bits; a product of signs is an exclusive or of bits."""
    point = lambda place: (grams >> np.uint64(21 * place)) & np.uint64((1 << 21) - 1)
    bits = _letter_bits(point(2), 2) ^ _letter_bits(point(1), 1) ^ _letter_bits(point(0), 0)
    return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)


class Profiles:
    """Turns texts into sums of bound trigram vectors."""

    def _add(self, out: np.ndarray, owners: np.ndarray, grams: np.ndarray) -> None:
        """Add each trigram's vector to the row of its text, a slab of distinct trigrams at a time."""
        order = np.argsort(grams)
        owners, grams = owners[order], grams[order]
        first = np.flatnonzero(np.diff(grams, prepend=~grams[:1]))
        number = np.repeat(np.arange(len(first)), np.diff(first, append=len(grams)))
        texts = np.arange(owners.min(initial=0), owners.max(initial=-1) + 1)
        for k in range(0, len(first), SLAB):
            vectors = _gram_vectors(grams[first[k:k + SLAB]])
            part = slice(first[k], first[k + SLAB] if k + SLAB < len(first) else len(grams))
            who, which = owners[part], number[part] - k
            if len(who) * 16 > len(texts) * len(vectors):  # most texts have most trigrams
                counts = np.bincount((who - texts[0]) * len(vectors) + which, minlength=len(texts) * len(vectors))
                out[texts] += counts.reshape(len(texts), -1).astype(np.float32) @ vectors
                continue
            for j in range(0, len(who), SLAB):
                by_text = np.argsort(who[j:j + SLAB], kind="stable")
                some, starts = np.unique(who[j:j + SLAB][by_text], return_index=True)
                out[some] += np.add.reduceat(vectors[which[j:j + SLAB][by_text]], starts)

    def _bundle(self, texts: list[str]) -> np.ndarray:
        """One vector per text; zero where a text has no letter."""
        joined = np.frombuffer("".join(f"  {t} " for t in texts).encode("utf-32-le", "replace"), np.uint32)
        ends = np.cumsum([len(t) + 3 for t in texts])
        out = np.zeros((len(texts), SIZE), np.float32)
        for k in range(0, len(joined) - 2, BLOCK_CHARS):
            points = joined[k:k + BLOCK_CHARS + 2]
            points = np.where(IS_LETTER[points], points, 0).astype(np.uint64)
            held = np.flatnonzero(points[1:-1])  # a gram belongs to its middle letter
            grams = (points[:-2] << np.uint64(42) | points[1:-1] << np.uint64(21) | points[2:])[held]
            self._add(out, np.searchsorted(ends, held + k + 1, "right"), grams)
        return out

    def bundle(self, texts: list[str]) -> np.ndarray:
        out, first, size = [np.zeros((0, SIZE), np.float32)], 0, 0
        for k, text in enumerate(texts):
            size += len(text)
            if size > BLOCK_CHARS or k - first >= BLOCK_TEXTS or k == len(texts) - 1:
                out.append(self._bundle([t.lower() for t in texts[first:k + 1]]))
                first, size = k + 1, 0
        return np.concatenate(out)


def learn_prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their unit prototypes from all rows with ``text`` and ``lang``.

    Each task sums its texts' unit vectors per language; only those sums, one per
    task, language and dimension, are shuffled.  Rows with a NULL or empty
    language, or without letters, teach nothing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = Profiles(), {}
        for batch in batches:
            texts, langs = batch.column(0).fill_null("").to_pylist(), np.array(batch.column(1).to_pylist(), object)
            vectors = profiles.bundle(texts)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * SIZE), pa.array(np.arange(SIZE)), pa.array(total)], ["lang", "place", "value"])

    rows = (docs.select("text", "lang").where("lang is not null and lang <> ''")
            .mapInArrow(run, "lang string, place long, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("places"))
            .orderBy("lang").collect())  # one row per language
    prototypes = np.array([[p.value for p in row.places] for row in rows]).reshape(len(rows), SIZE)
    norms = np.linalg.norm(prototypes, axis=1)
    return [r.lang for r, n in zip(rows, norms) if n], (prototypes[norms > 0] / norms[norms > 0, None]).astype(np.float32)


def language_column(text, languages: list[str], prototypes: np.ndarray):
    """Column expression: a struct of ``lang`` and ``score`` (the cosine, at least 0).

    ``und`` with score 0 for a text that is NULL or has no letter, and for every
    text where no language was learned.  On a tie the first language wins.
    """

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = Profiles()
        for column in batches:
            vectors = profiles.bundle(column.fill_null("").to_pylist())
            norms = np.linalg.norm(vectors, axis=1)
            langs, scores = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
            if languages:
                cosines = vectors @ prototypes.T / np.maximum(norms, 1e-9)[:, None]
                known, best = norms > 0, cosines.argmax(axis=1)
                langs[known] = np.array(languages, object)[best[known]]
                scores[known] = np.clip(cosines.max(axis=1)[known], 0, 1)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return identify(text)
