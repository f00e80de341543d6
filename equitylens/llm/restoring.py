"""Disguised words made readable: a noisy channel under a character language model.

Writers hide words from filters by look-alike signs (``1d10t``), by spacing
(``i d i o t``) and by repetition (``idiiiot``).  Each disguised place becomes a
lattice of what it may stand for, and the likeliest path is its reading.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.llm.words import slices

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
#: What the channel charges, in nats: a sign for a letter, a sign that says nothing, a
#: letter said more or less often, a space left out.
SIGN, NOISE, REPEATED, JOINED = 1.0, 4.0, 0.5, 0.5
#: Symbols of the language model: a break, a to z, and classes of all other letters.
SYMBOLS, PLAIN = 64, 27
#: Pairs and single symbols that back up a rare triple, as so many sightings.
BACKING = 5.0
REMEMBERED = 200_000
_KNOWN = 0x3000
_LETTER, _SIGN, _SPACE = 1, 2, 4


@lru_cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each low code point its kind, its lower case and its symbol."""
    kind, lower = np.zeros(_KNOWN, np.uint8), np.arange(_KNOWN, dtype=np.uint32)
    for code in range(_KNOWN):
        char = chr(code)
        small = char.lower()
        kind[code] = _LETTER * char.isalpha() | _SIGN * (char in LOOKALIKES) | _SPACE * char.isspace()
        lower[code] = ord(small) if len(small) == 1 and ord(small) < _KNOWN else code
    symbol = np.where(kind & _LETTER, PLAIN + lower % (SYMBOLS - PLAIN), 0)
    symbol[97:123] = symbol[65:91] = np.arange(1, 27)
    return kind, lower, symbol.astype(np.int64)


def code_points(texts: list[str]) -> np.ndarray:
    """All texts' code points, a line feed after each text."""
    return np.frombuffer("".join(f"{x}\n" for x in texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def kinds(codes: np.ndarray) -> np.ndarray:
    """Letters, look-alike signs and white space as bits; all beyond the low code points are letters."""
    return np.where(codes < _KNOWN, _tables()[0][np.minimum(codes, _KNOWN - 1)], _LETTER)


def lowered(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < _KNOWN, _tables()[1][np.minimum(codes, _KNOWN - 1)], codes)


def symbols(codes: np.ndarray) -> np.ndarray:
    return np.where(codes < _KNOWN, _tables()[2][np.minimum(codes, _KNOWN - 1)], PLAIN + codes.astype(np.int64) % (SYMBOLS - PLAIN))


def _triples(texts: list[str]) -> np.ndarray:
    """How often each symbol follows each pair; breaks in a row are one."""
    said = symbols(code_points(texts))
    said = np.append([0, 0], said[(said > 0) | np.append(True, said[:-1] > 0)])
    return np.bincount((said[:-2] * SYMBOLS + said[1:-1]) * SYMBOLS + said[2:], minlength=SYMBOLS**3)


class Reader:
    """Finds and reads disguised places, by the costs of a language model."""

    def __init__(self, counts: np.ndarray):
        """``counts``: sightings of each triple of symbols."""
        triples = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float64)
        single = triples.sum((0, 1)) + 1
        pairs = triples.sum(0) + BACKING * single / single.sum()
        pairs /= pairs.sum(1, keepdims=True)
        triples += BACKING * pairs
        self.costs = (-np.log(triples / triples.sum(2, keepdims=True))).astype(np.float32)
        self.flat, self.read_before = None, {}

    def __getstate__(self) -> dict:
        return {"costs": self.costs, "flat": None, "read_before": {}}

    def read(self, place: str) -> str:
        """The likeliest reading of a disguised place (Viterbi over pairs of symbols)."""
        if place in self.read_before:
            return self.read_before[place]
        if self.flat is None:
            self.flat = self.costs.ravel().tolist()
        paths = {(0, 0): (0.0, None)}
        for options in lattice(place):
            ahead = {}
            for (before, last), (cost, path) in paths.items():
                for said, charge in options:
                    a, b, total = before, last, cost + charge
                    for symbol in said[1]:
                        if symbol or b:
                            total += self.flat[(a * SYMBOLS + b) * SYMBOLS + symbol]
                            a, b = b, symbol
                    if (a, b) not in ahead or total < ahead[a, b][0]:
                        ahead[a, b] = total, (path, said[0])
            paths = ahead
        end = [(cost + (self.flat[(a * SYMBOLS + b) * SYMBOLS] if b else 0), k) for k, ((a, b), (cost, _)) in enumerate(paths.items())]
        path, said = list(paths.values())[min(end)[1]][1], []
        while path:
            path, letters = path
            said.append(letters)
        if len(self.read_before) >= REMEMBERED:
            self.read_before.clear()
        self.read_before[place] = "".join(reversed(said))
        return self.read_before[place]

    def restored(self, texts: list[str]) -> list[str]:
        """The texts with every disguised place as it reads; all else stays."""
        codes = code_points(texts)
        begin, end = disguised(codes)
        starts = np.cumsum([0, *(len(x) + 1 for x in texts)])
        found = np.searchsorted(begin, starts)
        result = list(texts)
        for k in np.flatnonzero(found[1:] > found[:-1]).tolist():
            text, parts, done = texts[k], [], 0
            for a, b in zip((begin[found[k] : found[k + 1]] - starts[k]).tolist(), (end[found[k] : found[k + 1]] - starts[k]).tolist()):
                parts += [text[done:a], self.read(text[a:b])]
                done = b
            result[k] = "".join([*parts, text[done:]])
        return result


def disguised(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where disguised places begin and end: words with a sign before a letter or a
    digit after one, or a letter three times in a row; and single letters with one
    character between, three or more."""
    kind, low = kinds(codes), lowered(codes)
    letter, sign, space = (kind & x > 0 for x in (_LETTER, _SIGN, _SPACE))
    digit = (codes >= 48) & (codes < 58)

    def ahead(x: np.ndarray, k: int) -> np.ndarray:
        return np.append(x[k:], np.zeros(min(k, len(x)), x.dtype))

    mark = (sign & ahead(letter, 1)) | (letter & ahead(digit, 1))
    mark |= letter & (low == ahead(low, 1)) & (low == ahead(low, 2))
    readable = letter | sign
    alone = readable & ~ahead(readable, 1) & ~np.append(False, readable[:-1])
    spaced = alone & ahead(alone, 2) & ahead(alone, 4) & (letter | ahead(letter, 2) | ahead(letter, 4))
    spaced &= (ahead(codes, 1) != 10) & (ahead(codes, 3) != 10)
    run = (np.flatnonzero(spaced)[:, None] + np.arange(5)).ravel()
    mark[run], space[run] = True, False
    inside = np.append(~space, False)
    begin = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    end = np.flatnonzero(~inside & np.append(False, inside[:-1]))
    held = np.append(0, np.cumsum(mark))
    chosen = held[end] > held[begin]
    return begin[chosen], end[chosen]


def lattice(place: str) -> list[list[tuple[tuple[str, tuple[int, ...]], float]]]:
    """For each step, what may be said (letters and their symbols) and its charge."""
    steps, k = [], 0
    readable = [False, False, *(x.isalpha() or x in LOOKALIKES for x in place), False, False]
    while k < len(place):
        char, run = place[k].lower(), 1
        while k + run < len(place) and place[k + run].lower() == char:
            run += 1
        if char.isalpha():
            steps.append([(char, REPEATED), (char * 2, REPEATED)] if run > 2 else [(char * run, 0.0)])
        elif char in LOOKALIKES:
            read = [(x, SIGN) for x in LOOKALIKES[char]]
            steps.append([*read, *((x * 2, SIGN) for x, _ in read if run > 1), (" ", NOISE), ("", NOISE)])
        elif readable[k : k + 5] == [False, True, False, True, False]:
            steps.append([(char, 0.0), ("", JOINED)])  # between single letters
        else:
            steps.append([(char * run, 0.0)])
        k += run
    return [[((x, _said(x)), charge) for x, charge in options] for options in steps]


@lru_cache(100_000)
def _said(letters: str) -> tuple[int, ...]:
    return tuple(symbols(np.array([ord(x) for x in letters], np.uint32)).tolist())


def fitted_reader(documents: DataFrame, text: str = "text") -> Reader:
    """A reader whose language model counts the characters of all ``documents``.

    Null texts say nothing.  The counts have at most SYMBOLS^3 rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                counts += _triples([x for x in part[text].to_pylist() if x])
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["triple", "times"])

    seen = documents.select(text).mapInArrow(count, "triple long, times long")
    sums = seen.groupBy("triple").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(SYMBOLS**3)
    counts[sums["triple"].to_numpy()] = sums["times"].to_numpy()
    return Reader(counts)
