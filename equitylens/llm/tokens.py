"""Byte-level BPE ids of whole texts, each distinct pre-token encoded once."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from equitylens.llm.words import mixed

#: Pre-tokens that a worker remembers at most; beyond it, it starts anew.
REMEMBERED = 2_000_000
#: White space of Unicode: the pattern's \s.
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("re", "ve", "ll", "s", "t", "m", "d")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def _kinds() -> np.ndarray:
    """The pattern's class of every code point: letter, number, white space, other."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x34000):  # no letters or numbers lie beyond
        table[code] = {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(chr(code))[0], _OTHER)
    table[_WHITE] = _SPACE
    return table


@lru_cache
def _scrambled() -> np.ndarray:
    return mixed(np.arange(1, 0x110001, dtype=np.uint64))


def pretokens(text: str, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the split pattern's matches begin in ``text``, texts joined without a
    gap that begin at ``documents``; and a 64-bit hash of each match.

    The pattern takes runs of letters, of numbers and of other signs, each with
    one plain space before it; runs of white space up to the last before a word;
    and an apostrophe with the English endings 's 't 're 've 'm 'll 'd.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    kind = _kinds()[codes]
    begins = np.ones(n, bool)
    begins[1:] = kind[1:] != kind[:-1]
    head = np.zeros(n + 1, bool)
    head[documents[documents < n]] = head[n] = True
    begins |= head[:n]
    # The last white space before a word stands alone, or goes with the word if it is a plain space.
    last = np.flatnonzero((kind == _SPACE) & np.append(begins[1:], True) & ~head[1:])
    begins[last] = True
    begins[last[codes[last] == 32] + 1] = False
    for at in np.flatnonzero((codes == 39) & begins):
        for ending in _CONTRACTIONS:
            end = int(at) + 1 + len(ending)
            if text[at + 1 : end] == ending and not head[at + 1 : end].any():
                begins[at + 1] = False
                begins[end : end + 1] = True
                break
    starts = np.flatnonzero(begins)
    length = np.diff(np.append(starts, n))
    power = np.cumprod(np.full(int(length.max()), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(n) - np.repeat(starts, length)
    values = _scrambled()[codes] * power[place]
    return starts, mixed(np.add.reduceat(values, starts) + length.astype(np.uint64))


class Encoder:
    """Ids of texts; ``encode`` gives those of a list of pre-tokens, white space
    last, and a count for each.

    Pre-tokens met before are looked up by hash in a table of fixed size, where
    a newcomer takes the place of another one with the same last bits.
    """

    SLOTS = 1 << 22

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.entries = np.zeros(self.SLOTS, np.int32)
        self.begin = np.zeros(1, np.int64)  # of each entry's ids
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> np.ndarray:
        """New entries for pre-tokens that the table doesn't hold."""
        order = np.argsort([x.isspace() for x in words], kind="stable")
        ids, counts = self.encode([words[k] for k in order])
        entries = np.empty(len(words), np.int64)
        entries[order] = np.arange(len(words)) + len(self.begin) - 1
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(counts))
        self.ids = np.append(self.ids, ids.astype(np.uint32))
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        self.keys[slots], self.entries[slots] = hashes, entries
        return entries

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: none), one after another, and where each text's begin."""
        values = [x or "" for x in texts.to_pylist()]
        text = "".join(values)
        documents = np.append(0, np.cumsum([len(x) for x in values], dtype=np.int64))
        starts, hashes = pretokens(text, documents)
        if len(self.begin) > REMEMBERED:
            self.forget()
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        entry = self.entries[slots].astype(np.int64)
        missed = np.flatnonzero((self.keys[slots] != hashes) | (hashes == 0))
        if len(missed):
            distinct, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            stops = np.append(starts, len(text))
            spans = zip(starts[missed[first]].tolist(), stops[missed[first] + 1].tolist())
            entry[missed] = self._learn(distinct, [text[a:b] for a, b in spans])[which]
        counts = self.begin[entry + 1] - self.begin[entry]
        ends = np.append(0, np.cumsum(counts))
        source = np.arange(ends[-1]) + np.repeat(self.begin[entry] - ends[:-1], counts)
        return self.ids[source], ends[np.searchsorted(starts, documents)]


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a byte-level BPE in the tokenizers library's JSON, kept by the worker."""
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    newline = ids_of("\n")[0]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # A line break never joins the word before or after it.  So one call
        # encodes all words but the white space at the end, and the breaks part them.
        said = next((k for k, x in enumerate(words) if x.isspace()), len(words))
        ids = ids_of("".join(f"{x}\n" for x in words[:said]))
        breaks = np.flatnonzero(ids == newline)
        blank = [ids_of(x) for x in words[said:]]
        counts = np.append(np.diff(breaks, prepend=-1) - 1, [len(x) for x in blank])
        return np.concatenate([np.delete(ids, breaks), *blank]), counts.astype(np.int64)

    return Encoder(encode)


def vocabulary_size(vocabulary: str) -> int:
    return Tokenizer.from_str(vocabulary).get_vocab_size()
