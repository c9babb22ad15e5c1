"""Language identification by a small convolutional network over bytes, trained and applied with numpy.

Filters of several widths slide over the bytes; each window of fixed length
keeps a filter's largest response, and a softmax layer turns these into
languages. A text is as likely in a language as its windows are on average, so
every byte of every text counts. A filter is a table of one row per byte class
and place, so a response is a sum of looked-up rows.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import append_columns
from tessera.llm.samples import labelled_sample

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
UNKNOWN = "und"
PLAIN_LETTER = re.compile(rb"[A-Za-z]")
#: Byte classes: other ASCII 0, a-z (of either case) 1 to 26, digits 27, and 28 on for the bytes of other characters.
CLASSES = bytes(c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 27 if 48 <= c <= 57 else 0 if c < 128 else c - 100 for c in range(256))
SIZE = 156


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``WINDOW`` byte classes that cover each text, the last one filled up with class 0, and each row's text."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = np.cumsum(counts) - counts
    rows = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    rows[np.arange(len(data)) + np.repeat(first * WINDOW - offsets[:-1], lengths)] = np.frombuffer(data.tobytes().translate(CLASSES), np.uint8)
    return rows.reshape(-1, WINDOW), text


def has_letter(data: bytes) -> bool:
    return bool(PLAIN_LETTER.search(data)) or (not data.isascii() and any(map(str.isalpha, data.decode("utf-8", "replace"))))


class LanguageModel:
    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def responses(self, rows: np.ndarray, with_places: bool = False):
        """Each filter's largest response in each window, at least 0, and where it was."""
        best, places = [], []
        for table in self.filters:
            n = WINDOW - len(table) + 1
            total = table[0].take(rows[:, :n], axis=0)
            for j in range(1, len(table)):
                total += table[j].take(rows[:, j : j + n], axis=0)
            best.append(total.max(axis=1))
            if with_places:
                places.append(total.argmax(axis=1))
        pooled = np.maximum(np.concatenate(best, axis=1), 0)
        return (pooled, np.concatenate(places, axis=1)) if with_places else pooled

    def log_probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.dense + self.bias
        z -= z.max(axis=1, keepdims=True)
        return z - np.log(np.exp(z).sum(axis=1, keepdims=True))

    def train(self, rows: np.ndarray, wanted: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.01, seed: int = 11) -> None:
        """Adam steps on the cross-entropy of windows; only the bytes of the largest response get a gradient."""
        rng, step = np.random.default_rng(seed), 0
        weights = [*self.filters, self.dense, self.bias]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(rows))
            for low in range(0, len(order), batch):
                x, y = rows[order[low : low + batch]], wanted[order[low : low + batch]]
                pooled, places = self.responses(x, with_places=True)
                error = np.exp(self.log_probabilities(pooled))
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.dense.T) * (pooled > 0)
                gradients = [np.zeros_like(w) for w in self.filters]
                for k, gradient in enumerate(gradients):
                    own = slice(k * FILTERS, (k + 1) * FILTERS)
                    for j in range(len(gradient)):
                        np.add.at(gradient[j], (np.take_along_axis(x, places[:, own] + j, axis=1), np.arange(FILTERS)), back[:, own])
                step += 1
                for w, g, m, s in zip(weights, [*gradients, pooled.T @ error, error.sum(axis=0)], mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)

    @classmethod
    def fit(cls, docs: DataFrame, label: str = "lang", most_labelled: int = 3000, most_windows: int = 12_000, epochs: int = 4) -> LanguageModel:
        """Learn from at most ``most_labelled`` rows with a label, and ``most_windows`` windows spread over their whole texts.

        Without any labelled text the model knows no language and every prediction is ``und``.
        """
        texts = labelled_sample(docs, docs.drop(label), label, most_labelled).select("text", F.col(label).cast("string").alias("label"))
        chosen = texts.mapInArrow(_spread(max(1, most_windows // most_labelled)), "label string, classes binary").toPandas()
        model = cls(sorted(set(chosen["label"])))
        if len(chosen):
            rows = np.frombuffer(b"".join(map(bytes, chosen["classes"])), np.uint8).reshape(-1, WINDOW)
            order = np.lexsort([*rows.T[:8], chosen["label"].to_numpy(str)])  # the same model however rows arrive
            wanted = np.searchsorted(model.languages, chosen["label"].to_numpy(str))
            model.train(rows[order], wanted[order], epochs * max(1, 4000 // len(rows)))
        return model

    def predict(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

        A null text, or one without any letter, is ``und`` with score 0.
        """

        def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
            n, total = len(offsets) - 1, np.zeros((len(offsets) - 1, max(1, len(self.languages))))
            rows, text = windows(data, offsets)
            for low in range(0, len(rows) if self.languages else 0, 64):  # so many responses fit the processor's cache
                np.add.at(total, text[low : low + 64], self.log_probabilities(self.responses(rows[low : low + 64])))
            total /= np.maximum(np.bincount(text, minlength=n), 1)[:, None]
            p = np.exp(total - total.max(axis=1, keepdims=True))
            best, p = total.argmax(axis=1), p.max(axis=1) / p.sum(axis=1)
            raw, bounds = data.tobytes(), offsets.tolist()
            known = np.array([bool(self.languages) and has_letter(raw[a:b]) for a, b in zip(bounds, bounds[1:])], bool)
            names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), known)]
            return [pa.array(names, pa.string()), pa.array(np.where(known, p, 0.0))]

        return append_columns(docs, compute, "lang_pred string, score double")


def _spread(most: int):
    """Up to ``most`` windows of each text, evenly spread from its start to its end."""

    def cut(batches):
        for batch in batches:
            names, found = [], []
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                rows, _ = windows(data, np.array([0, len(data)]))
                for k in np.unique(np.linspace(0, len(rows) - 1, most).astype(int)) if len(rows) else ():
                    names.append(label)
                    found.append(rows[k].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.binary())], names=["label", "classes"])

    return cut
