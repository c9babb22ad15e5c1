"""Group spelling variants: find every pair of words that are one edit apart, and the form that each word is probably meant to be.

Comparing all words is out of the question, and so is a list of all edits over a
real alphabet. So letters are first hashed to a few symbols. One edit of a word is
at most one edit of its reduced form; the full neighbourhood of a reduced word is
small, and those of its members that are reduced words too lead to all candidates.
The original words decide.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import MIX, release_memory, text_bytes
from tessera.llm.keys import KeyFilter
from tessera.llm.tables import stored

LETTERS = "[a-zA-ZÀ-ÿ]"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Letters are hashed to so many symbols: fewer make smaller neighbourhoods, more make fewer false candidates.
SYMBOLS = 8
#: A reduced word is a number in this base (modulo 2**64), so that every edit of it is a few additions.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Texts are searched, words counted and neighbourhoods made for about so many characters, words and letters at a time.
TEXT_PART, MOST_COUNTED, LETTERS_PART = 1 << 20, 1 << 17, 1 << 14


def text_parts(text: str, letters: str = LETTERS, size: int = TEXT_PART) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that don't end inside a word."""
    word, start = re.compile(letters + "*"), 0
    while start < len(text):
        end = word.match(text, min(start + size, len(text))).end()
        yield text[start:end]
        start = end


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3, letters: str = LETTERS) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts.

    A word is a longest row of ``letters``, with A-Z in lower case. Shorter and rarer
    words than asked for are left out. A null text has no words.
    """
    word = re.compile(f"{letters}{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            offsets = offsets.tolist()
            for start, end in zip(offsets, offsets[1:]):
                for part in text_parts(data[start:end].tobytes().translate(LOWER).decode(errors="replace"), letters):
                    found.update(word.findall(part))
                if len(found) > MOST_COUNTED:
                    yield rows()
                    found.clear()
        yield rows()
        release_memory()

    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Reduced:
    """Words as rows of symbols: ``term`` is a letter's part of the word's number, ``before`` the sum of those before it."""

    def __init__(self, words: pa.Array, symbols: int):
        self.size = pc.utf8_length(words).to_numpy(False).astype(np.int64)
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.symbols = symbols
        self.symbol = ((letters * MIX) >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)
        self.word = np.repeat(np.arange(len(words)), self.size)
        self.start = np.cumsum(self.size) - self.size
        self.powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(self.size.max(initial=0), BASE)]))
        self.power = self.powers[np.arange(len(letters)) - self.start[self.word]]
        term = self.symbol * self.power
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(term, dtype=np.uint64)])
        self.term, self.before = term, total[:-1] - total[self.start][self.word]
        self.keys = total[self.start + self.size] - total[self.start]

    def neighbourhood(self) -> tuple[np.ndarray, np.ndarray]:
        """Words, and the numbers of all that their reduced forms become by no edit or one, each once."""
        after = self.keys[self.word] - self.before - self.term
        first = np.zeros(len(self.word), bool)
        first[self.start[self.size > 0]] = True
        again = ~first & (self.symbol == np.roll(self.symbol, 1))
        words, keys = [np.arange(len(self.size)), self.word[~again]], [self.keys, (self.before + after * BASE_INVERSE)[~again]]
        for symbol in np.arange(1, self.symbols + 1, dtype=np.uint64):
            other = self.symbol != symbol
            put = symbol * self.power
            words += [self.word[other], self.word[other], np.arange(len(self.size))]
            keys += [(self.before + put + after)[other], (self.before + put + (self.term + after) * BASE)[other], self.keys + symbol * self.powers[self.size]]
        return np.concatenate(words), np.concatenate(keys)


def near_words(counts: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n``: all ordered pairs of distinct words that differ by one letter put in, left out or replaced."""

    def reduce_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(Reduced(batch.column(0), symbols).keys.view(np.int64)))

    words = stored(counts.select("word", "n").mapInArrow(reduce_words, "word string, n long, key long"), "words")
    known = KeyFilter(words)

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(pc.utf8_length(batch.column(0)).to_numpy(False))
            for part in np.split(np.arange(len(upto)), np.flatnonzero(np.diff(upto // LETTERS_PART)) + 1):
                if len(part):
                    rows = batch.slice(part[0], len(part))
                    word, key = Reduced(rows.column(0), symbols).neighbourhood()
                    hit = known.passes(key)
                    both = np.unique(np.stack([word[hit].astype(np.uint64), key[hit]], axis=1), axis=0)
                    at = pa.array(both[:, 0].astype(np.int64))
                    yield pa.RecordBatch.from_arrays([rows.column(0).take(at), rows.column(1).take(at), pa.array(both[:, 1].copy().view(np.int64))], names=["word", "n", "key"])
        release_memory()

    around = words.select("word", "n").mapInArrow(surround, "word string, n long, key long")
    # Spark measures the words, not their many neighbours, and would broadcast those
    pairs = around.hint("merge").join(words.toDF("near", "near_n", "key"), "key").where("word != near")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for a table of words and forms: every step doubles how far a word looks ahead."""
    reach = stored(forms.toDF("word", "root"), "forms")
    while True:
        ahead = reach.toDF("root", "next")
        reach = stored(reach.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if reach.where("moved").isEmpty():
            return reach.drop("moved")
        reach = reach.drop("moved")


def spelling_variants(counts: DataFrame, symbols: int = SYMBOLS, times: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` for every row of ``counts`` (distinct words and how often they occur).

    A word's form is the most frequent word one edit away (of equals the first in
    code-point order) if it is at least ``times`` as frequent as the word, else null.
    ``root`` is where the forms lead from word to word; a word without a form is its own.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(counts, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.less") >= times * F.col("n")
    found = stored(counts.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                                           F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")), "variants")
    roots = _last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
