"""Licence statements in texts: identifier tags, notice phrases, expressions."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from equitylens.llm.batches import with_text_columns

#: Notice phrases as lower-case words, and the licence that each one names.
NOTICES = {
    "all rights reserved": "reserved",
    "apache license version 2 0": "apache-2.0",
    "boost software license": "bsl-1.0",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}
#: How freely a text under a licence may be reused, by the licence's first letters.
FREEDOM = {
    "agpl": 0.3, "apache": 1.0, "bsd": 1.0, "bsl": 1.0, "cc-by": 0.9, "cc-by-nc": 0.2, "cc-by-nd": 0.2,
    "cc-by-sa": 0.6, "cc0": 1.0, "epl": 0.6, "gpl": 0.4, "isc": 1.0, "lgpl": 0.5, "mit": 1.0, "mpl": 0.7,
    "public-domain": 1.0, "reserved": 0.0, "unlicense": 1.0, "zlib": 1.0,
}
TAG = "spdx license identifier"
#: An exception ("GPL-2.0 WITH Classpath-exception-2.0") lifts a licence by this much.
EXCEPTION = 0.2
STRENGTH = {"or": 1, "and": 2, "with": 3}

SCHEMA = "n_words long, places array<struct<phrase: string, word: long>>, labels array<string>, freedom double"

# Lower-case letters, digits and all of UTF-8's higher bytes make up words.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_TAGGED = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TERM = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")


def freedom(licence: str) -> float:
    """How freely the licence's texts may be reused, 0 to 1; an unknown one: 0."""
    known = [x for x in FREEDOM if licence == x or licence.startswith(f"{x}-")]
    return FREEDOM[max(known, key=len)] if known else 0.0


def postfix(expression: str) -> list[str]:
    """Licences and operators of an expression, operators after their operands.

    OR binds loosest, then AND, then WITH.  Reading ends where the grammar does:
    at a term that follows another one, or a bracket that nothing opened.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = False
    for term in map(str.lower, _TERM.findall(expression)):
        if term in STRENGTH:
            if not operand:
                break
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[term]:
                output.append(waiting.pop())
            waiting.append(term)
            operand = False
        elif term == ")":
            if not operand or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                output.append(top)
        elif operand:
            break
        elif term == "(":
            waiting.append(term)
        else:
            output.append(term)
            operand = True
    return output + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[list[str], float]:
    """The licences of an expression and its freedom: of alternatives the freest
    counts, of joint conditions the strictest.  An operator without its second
    operand counts as absent."""
    licences: list[str] = []
    values: list[float] = []
    terms = postfix(expression)
    for k, term in enumerate(terms):
        if term not in STRENGTH:
            exception = "with" in terms[k + 1 : k + 2]
            licences += [] if exception else [term]
            values.append(EXCEPTION if exception else freedom(term))
        elif len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append(min(1.0, left + right) if term == "with" else max(left, right) if term == "or" else min(left, right))
    return licences, values[-1] if values else 0.0


@lru_cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (TAG, *NOTICES):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scanned(text: str) -> tuple[int, list[dict], list[str], float]:
    """Number of words, places of phrases, licences named, and their freedom."""
    words = text.encode().translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, word, at = [], 0, 0
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase) - 1
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        places.append({"phrase": phrase, "word": word})
    found = {x["phrase"] for x in places}
    labels = {NOTICES[x] for x in found if x != TAG}
    values = [freedom(x) for x in labels if not any(y.startswith(f"{x}-") for y in labels)]
    for expression in _TAGGED.findall(text) if TAG in found else []:
        licences, value = evaluate(expression)
        labels.update(licences)
        values.append(value)
    return len(words), places, sorted(labels), min(values, default=0.0)


def licence_scan(documents: DataFrame, text: str = "text") -> DataFrame:
    """The other columns of ``documents`` with what `scanned` finds in each text:
    ``n_words``, ``places``, ``labels`` and ``freedom`` (0 also where no licence is named).

    A null text is empty.  Rows stay where they are: no shuffle.
    """

    def scan(rows: pa.RecordBatch) -> list:
        return [list(x) for x in zip(*(scanned(x.as_py() or "") for x in rows[text]))]

    return with_text_columns(documents, text, SCHEMA, scan)
