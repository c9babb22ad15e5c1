"""Cut text into the pieces that byte-level BPE encodes one by one, without a regular expression.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
A character's class and its next neighbours turn it into one of eight symbols;
an automaton of eight states says before which symbols a piece starts. Each
symbol is a function from states to states. Composing functions is associative,
so the whole text is scanned in parallel columns: first each row's composed
function, then the state in which each row begins, then every state.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable

import numpy as np

from tessera.llm.batches import ragged, slice_keys

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
LETTER, DIGIT, OTHER, SPACE, BLANK = range(5)
# Symbols: the first three classes, then an apostrophe that begins a contraction
# of one or two letters, a space or other blank before a visible character, and any other blank.
QUOTE_ONE, QUOTE_TWO, LAST_SPACE, LAST_BLANK, INNER_BLANK = range(3, 8)
# States: what the open piece is. ONE_LEFT and TWO_LEFT are letters of a contraction to come.
IN_WORD, IN_NUMBER, IN_OTHER, AFTER_SPACE, IN_BLANKS, TWO_LEFT, ONE_LEFT, CLOSED = range(8)
WIDTH = 256


def _next(symbol: int, state: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a piece starts at the symbol."""
    if symbol == LETTER:
        if state in (TWO_LEFT, ONE_LEFT):
            return state + 1, False
        return IN_WORD, state not in (IN_WORD, AFTER_SPACE)
    if symbol == DIGIT:
        return IN_NUMBER, state not in (IN_NUMBER, AFTER_SPACE)
    if symbol in (OTHER, QUOTE_ONE, QUOTE_TWO):
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, False
        return {OTHER: IN_OTHER, QUOTE_ONE: ONE_LEFT, QUOTE_TWO: TWO_LEFT}[symbol], True
    if symbol == INNER_BLANK:
        return IN_BLANKS, state != IN_BLANKS
    return (AFTER_SPACE if symbol == LAST_SPACE else CLOSED), True


@functools.cache
def _automaton() -> tuple[np.ndarray, bytes, bytes, int]:
    """The composition of any function with a symbol's; a function's value; where pieces start; the identity.

    Symbols 8 to 15 are the same ones as the first of a text, where nothing is
    open. The first functions are those of the symbols, by number.
    """
    plain = [tuple(_next(s, state)[0] for state in range(8)) for s in range(8)]
    symbols = plain + [(f[CLOSED],) * 8 for f in plain]
    functions = [*symbols, tuple(range(8))]
    for f in functions:  # grows until composing gives nothing new
        functions += [h for g in symbols if (h := tuple(g[x] for x in f)) not in functions]
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    compose = np.array([[number[tuple(g[x] for x in f)] for g in symbols] for f in functions], np.uint8)
    value = bytes(x for f in functions for x in f)
    starts = [[_next(s, state)[1] for state in range(8)] for s in range(8)] + [[True] * 8] * 8
    return compose.ravel(), value.ljust(256), bytes(x for row in starts for x in row).ljust(256), len(symbols)


@functools.cache
def _symbols() -> bytes:
    """The symbol of a character by its own class and, in eights, the next one's."""
    table = bytearray(256)
    for after in range(5):
        for kind in range(5):
            table[8 * after + kind] = kind if kind < SPACE else INNER_BLANK if after >= SPACE else kind + LAST_SPACE - SPACE
    return bytes(table)


def _translate(values: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(values.tobytes().translate(table), np.uint8)


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = BLANK
    table[0x20] = SPACE
    return table


def _states(symbols: np.ndarray) -> np.ndarray:
    """The state before each symbol, by a scan over composed functions."""
    compose, value, _, identity = _automaton()
    rows = -(-len(symbols) // WIDTH)
    columns = np.zeros(rows * WIDTH, np.uint8)
    columns[: len(symbols)] = symbols
    columns = np.ascontiguousarray(columns.reshape(rows, WIDTH).T).astype(np.intp)
    so_far = np.full((WIDTH + 1, rows), identity, np.uint8)
    for k in range(WIDTH):
        np.take(compose, (so_far[k].astype(np.intp) << 4) + columns[k], out=so_far[k + 1], mode="clip")
    state, enters = CLOSED, np.zeros(rows, np.uint8)
    for k, whole in enumerate(so_far[WIDTH].tolist()):
        enters[k] = state
        state = value[whole * 8 + state]
    return _translate((so_far[:WIDTH] * np.uint8(8) + enters).T, value)[: len(symbols)]


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte at which each piece of the texts in ``data`` starts; no piece crosses texts."""
    if not len(data):
        return np.zeros(0, np.int64)
    if data.max() < 0x80:
        points, lead, bounds = data, None, offsets
    else:
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        bounds = np.searchsorted(lead, offsets)
    kinds = _classes().take(points, mode="clip")
    bounds = np.unique(bounds)
    follows = np.empty_like(kinds)
    follows[:-1] = kinds[1:]
    follows[bounds[1:] - 1] = BLANK
    symbols = _translate(follows * np.uint8(8) + kinds, _symbols()).copy()
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        last = bounds[np.searchsorted(bounds, quotes, side="right")] - 1
        one, two = points[np.minimum(quotes + 1, last)], points[np.minimum(quotes + 2, last)]
        inside = quotes + 2 <= last
        pair = inside & (((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l"))))
        symbols[quotes[pair]] = QUOTE_TWO
        symbols[quotes[(quotes < last) & np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_ONE
    symbols[bounds[:-1]] += 8
    found = np.flatnonzero(_translate(symbols * np.uint8(8) + _states(symbols), _automaton()[2]))
    return found if lead is None else lead[found]


class PieceCache:
    """Token ids of pieces, kept between batches; ``encode`` is asked once for each new piece.

    A piece is found by a 64-bit key in one of two places of a table of fixed
    size. A full cache is emptied, so memory is bounded and only speed depends
    on what it holds.
    """

    SLOTS, MOST_IDS = 21, 1 << 22

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << self.SLOTS, np.uint64)
        self.entry = np.zeros(1 << self.SLOTS, np.int32)
        self.ids, self.used = np.zeros(1 << 16, np.int32), 0
        self.begin, self.count, self.entries = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32), 0

    def _second(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(8)) & np.uint64((1 << self.SLOTS) - 1)).astype(np.int64)

    def _add(self, pieces: list[bytes]) -> int:
        """Encode the pieces and store their ids; returns the first one's entry."""
        lists = self.encode(pieces)
        count = np.fromiter(map(len, lists), np.int32, len(lists))
        flat = np.fromiter((i for x in lists for i in x), np.int32, int(count.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while self.entries + len(count) > len(self.count):
            self.begin, self.count = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.count))
        first, new = self.entries, slice(self.entries, self.entries + len(count))
        self.ids[self.used : self.used + len(flat)] = flat
        self.begin[new], self.count[new] = self.used + np.cumsum(count) - count, count
        self.used, self.entries = self.used + len(flat), self.entries + len(count)
        return first

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the texts in ``data``, and at which id each text starts (and the last ends)."""
        starts = piece_starts(data, offsets)
        ids, upto = self.lookup(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts)
        return ids, upto[np.searchsorted(starts, offsets)]

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the slices of ``data``, and at which id each slice starts (and the last ends)."""
        if self.used + self.entries > self.MOST_IDS:
            self.clear()
        keys = slice_keys(data, starts, ends)
        slots = (keys >> np.uint64(64 - self.SLOTS)).astype(np.int64)
        missing = np.flatnonzero(self.keys.take(slots) != keys)
        slots[missing] = self._second(keys[missing])
        entry = self.entry.take(slots)
        missing = missing[self.keys[slots[missing]] != keys[missing]]
        if len(missing):
            new, where, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            where, raw = missing[where], data.tobytes()
            first = self._add([raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            entry[missing] = first + back
            slots = (new >> np.uint64(64 - self.SLOTS)).astype(np.int64)
            slots = np.where(self.keys[slots] == 0, slots, self._second(new))
            self.keys[slots], self.entry[slots] = new, first + np.arange(len(new))
            # of two new pieces for one slot the later stays, in both arrays
        count = self.count[entry].astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(count)])
        return self.ids[ragged(self.begin[entry].astype(np.int64), count)], upto
