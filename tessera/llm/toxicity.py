"""Toxicity of documents whose words may be disguised.

A noisy channel writes letters as digits and symbols, stretches them and puts
gaps between them. For every disguised word a lattice of the letters that each
character may stand for is decoded (Viterbi) under a character model of the
corpus. A logistic model over parts of the restored words then scores the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import append_columns, release_memory, runs, text_bytes
from tessera.llm.pieces import PieceCache
from tessera.llm.samples import labelled_sample

#: The letters that a character may stand for besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
#: Log-probabilities of the channel: a letter written as another character, a letter repeated, a character
#: put in between; one that may stand for a letter is seldom put in between.
DISGUISED, REPEATED, INSERTED, ODDLY_INSERTED = -2.0, -0.7, -2.5, -6.0
EDGE, FOREIGN, LETTERS = 0, 27, 28  # codes of the character model; a-z are 1 to 26
CODES = bytes(c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else FOREIGN if c >= 128 else EDGE for c in range(256))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that go on with a character
WIDTHS = np.array([1 if c < 0xC0 else 2 if c < 0xE0 else 3 if c < 0xF0 else 4 for c in range(256)])  # of a character, by its first byte
PART = 5
#: Numbers, amounts, dates and rows of such.
NUMBER = re.compile(r"[-+(~$€£|\s]*\d[\d\s.,:;/()+\-–%°|]*[$€£]*")
PUNCTUATION = ".,;:?!\"'()[]{}<>"


def character_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | the two before it), from the letters of all documents; its size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for low, high in runs(offsets):
                codes = np.frombuffer(data[offsets[low] : offsets[high]].tobytes().translate(CODES, CONTINUED), np.uint8).astype(np.int64)
                total += np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], minlength=LETTERS**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["code", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(LETTERS**3)
    counts[found["code"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    pairs, single = counts.sum(0), counts.sum((0, 1)) + 1
    backed = (pairs + 20 * single / single.sum()) / (pairs.sum(1, keepdims=True) + 20)
    return np.log((counts + 20 * backed) / (counts.sum(2, keepdims=True) + 20))


def code(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else FOREIGN if letter.isalpha() else EDGE


def restore(word: str, model: list) -> str:
    """The likeliest plain word behind a written one; ``model[a][b][c]`` is log P(c | a, b) by letter codes.

    In a word without any letter, a character written just twice stands for two letters.
    """
    letterless = not any(map(str.isalpha, word))
    best = {(EDGE, EDGE, ""): (0.0, None)}  # the last two letters and the written one; letters so far as linked pairs
    for i, character in enumerate(word):
        after: dict = {}
        twice = letterless and character in LOOKS_LIKE and word[i - 1 : i] == character and character not in (word[i - 2 : i - 1], word[i + 1 : i + 2])
        choices = [(x, DISGUISED) for x in LOOKS_LIKE.get(character, "")]
        if character.isalpha():
            choices.append((character, 0.0))
        for (a, b, last), (score, letters) in best.items():
            steps = [((b, c := code(x), x), score + cost + model[a][b][c], (letters, x)) for x, cost in choices]
            if not character.isalpha() and not twice:
                steps.append(((a, b, last), score + (ODDLY_INSERTED if character in LOOKS_LIKE else INSERTED), letters))
            if last and not twice and (character == last or last in LOOKS_LIKE.get(character, "")):
                steps.append(((a, b, last), score + REPEATED, letters))
            for state, value, path in steps:
                if state not in after or after[state][0] < value:
                    after[state] = (value, path)
        best = after
    (_, _, _), (_, letters) = max(best.items(), key=lambda x: x[1][0] + model[x[0][0]][x[0][1]][EDGE])
    out = []
    while letters:
        letters, letter = letters
        out.append(letter)
    return "".join(reversed(out))


def plain_word(written: str, model: list) -> str:
    """A word in lower case without punctuation; restored if its letters are mixed with others, all replaced, stretched or spaced."""
    word = written.lower().strip(PUNCTUATION)
    stretched = any(a == b == c for a, b, c in zip(word, word[1:], word[2:]))
    if word.isalpha() and not stretched:
        return word
    if not any(map(str.isalpha, word)) and (NUMBER.fullmatch(word) or len(set(word) & set(LOOKS_LIKE)) < 2):
        return word
    return restore(written.lower().rstrip(".,;:?\"'").lstrip("\"'"), model)


def parts(word: str) -> set[str]:
    edged = f"^{word}$"
    return {edged[i : i + PART] for i in range(max(1, len(edged) - PART + 1))}


def written_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words between white space start and end; three or more single characters in a row are one word."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    opens, closes = ~blank, ~blank
    opens[1:] &= blank[:-1]
    closes[:-1] &= blank[1:]
    bounds = offsets[(offsets > 0) & (offsets < len(data))]
    opens[bounds], closes[bounds - 1] = ~blank[bounds], ~blank[bounds - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(starts) < 3:
        return starts, ends
    single = ends - starts == WIDTHS[data[starts]]
    joined = single[1:] & single[:-1] & (starts[1:] == ends[:-1] + 1)  # with the word before
    joined &= ~np.isin(starts[1:], offsets)
    long = np.zeros_like(joined)
    long[1:] |= joined[:-1] & joined[1:]
    long[:-1] |= joined[:-1] & joined[1:]
    return starts[np.concatenate([[True], ~long])], ends[np.concatenate([~long, [True]])]


class ToxicityModel:
    """Weights of word parts. ``fit`` learns them; ``score`` applies them to whole texts on the executors."""

    def __init__(self, letters: np.ndarray, known: list[str], weights: np.ndarray, bias: float):
        self.letters, self.known, self.weights, self.bias = letters, known, weights, bias

    def _cache(self) -> PieceCache:
        letters, known = self.letters.tolist(), {p: i for i, p in enumerate(self.known)}
        return PieceCache(lambda words: [[known[p] for p in parts(plain_word(w.decode(), letters)) if p in known] for w in words])

    @staticmethod
    def _present(cache: PieceCache, data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of text and known part."""
        starts, ends = written_words(data, offsets)
        ids, upto = cache.lookup(data, starts, ends)
        bounds = upto[np.searchsorted(starts, offsets)]
        pairs = np.unique(np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)) * size + ids)
        return pairs // size, pairs % size

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000, most_parts: int = 400) -> ToxicityModel:
        """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the whole texts of at most ``most_labelled`` of them.

        The character model is counted over all of ``docs``. The ``most_parts``
        parts that stand out most in toxic texts are weighted by a logistic
        model; without toxic and other examples every score is the share of toxic ones.
        """
        letters = character_model(docs)
        sample = labelled_sample(labels, docs, "toxic", most_labelled).select("text", F.col("toxic").cast("long").alias("toxic"))
        model = letters.tolist()

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[str, set[str]] = {}
            total = (Counter(), Counter())
            for batch in batches:
                for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    data = np.frombuffer(text.encode(), np.uint8)
                    starts, ends = written_words(data, np.array([0, len(data)]))
                    raw, found = data.tobytes(), set()
                    for word in {raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())}:
                        if word not in seen:
                            if len(seen) > 20_000:
                                seen.clear()
                            seen[word] = parts(plain_word(word.decode(), model))
                        found |= seen[word]
                    total[toxic > 0].update(found)
                    total[toxic > 0][""] += 1  # stands for the text itself
            names = list(total[0] | total[1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([t[x] for x in names], pa.int64()) for t in total)], names=["part", "other", "toxic"])
            del seen, total, names
            release_memory()

        counts = sample.mapInArrow(count, "part string, other long, toxic long").groupBy("part").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        texts = counts.where("part = ''").first()
        if not texts or not texts.other or not texts.toxic:
            share = texts.toxic / (texts.other + texts.toxic) if texts else 0.0
            return cls(letters, [], np.zeros(0), math.log((share + 1e-6) / (1 - share + 1e-6)))
        rate = (F.col("toxic") + F.col("other")) / (texts.toxic + texts.other)
        surplus = (F.col("toxic") - texts.toxic * rate) / F.sqrt(texts.toxic * rate * (1 - rate) + 0.5)
        chosen = counts.where("part != ''").orderBy(surplus.desc(), "part").limit(most_parts)
        fitted = cls(letters, [r.part for r in chosen.collect()], np.zeros(0), 0.0)
        size = len(fitted.known)

        def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cache = fitted._cache()
            for batch in batches:
                data, offsets = text_bytes(batch.column(0))
                for low, high in runs(offsets):
                    text, part = cls._present(cache, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], size)
                    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(high - low + 1)).astype(np.int32)), pa.array(part.astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([lists, batch.column(1).slice(low, high - low)], names=["parts", "toxic"])

        # equal examples count as one with a weight, so what comes here is small
        rows = sample.mapInArrow(present, "parts array<int>, toxic long").groupBy("parts", "toxic").count().collect()
        x = np.zeros((len(rows), size + 1))
        x[:, size] = 1
        for i, row in enumerate(rows):
            x[i, row.parts] = 1
        weights = logistic(x, np.array([float(r.toxic > 0) for r in rows]), np.array([float(r["count"]) for r in rows]))
        fitted.weights, fitted.bias = weights[:-1], float(weights[-1])
        return fitted

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, from 0 to 1. Null and empty texts have the score of a text without any known part."""
        held: list[PieceCache] = []

        def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            if not held:
                held.append(self._cache())
            text, part = self._present(held[0], data, offsets, max(1, len(self.known)))
            total = self.bias + np.bincount(text, self.weights[part], len(offsets) - 1)
            return [pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))]

        return append_columns(docs, compute, "score double")


def logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float = 0.3, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton steps; the last column is the bias and free."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (counts * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ x + np.diag(ridge), x.T @ (counts * (y - p)) - ridge * w)
        w += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-5:
            break
    return w
