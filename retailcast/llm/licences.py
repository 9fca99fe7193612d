"""Find licence tags and notices in texts, and judge licence expressions.

One Aho-Corasick automaton finds all phrases in one pass over a text's
words.  Where it finds an SPDX tag, the expression behind the tag is put
into postfix order by a shunting-yard parser and evaluated: ``OR`` needs
one permissive side, ``AND`` both, and ``WITH`` relaxes a copyleft licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from retailcast.llm.staging import in_small_batches

# Phrase -> label.  A phrase counts where its words stand one after the other.
MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Notices that grant or reserve rights without naming a licence above.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "all rights reserved": "reserved",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
TAG_IN_TEXT = re.compile(r"(?i)spdx[^0-9a-z]+license[^0-9a-z]+identifier[^0-9a-z(]*([^\r\n]*)")

# Licence families by the start of their SPDX id, and whether they allow closed reuse.
FAMILIES = {
    "agpl": False, "apache": True, "bsd": True, "bsl": True, "cc-by-nc": False, "cc-by-sa": False,
    "cc-by": True, "cc0": True, "epl": False, "gpl": False, "isc": True, "lgpl": False, "mit": True,
    "mpl": False, "unlicense": True, "zlib": True,
}
BINDS = {"or": 1, "and": 2, "with": 3}
WEIGHTS = {"tag": 0.95, "notice": 0.8, "mention": 0.6}

_TO_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "expression string, permissive boolean, score double"
)


def family(licence: str) -> str | None:
    """The longest known family whose name starts an SPDX id."""
    name = licence.lower()
    return max((f for f in FAMILIES if name == f or name.startswith((f + "-", f + "+"))), key=len, default=None)


def postfix(expression: str) -> list[str]:
    """Operands and operators of a licence expression in postfix order.

    Reading stops before the first token that cannot continue the
    expression, so prose after a tag does no harm.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[0-9A-Za-z.+:-]+|\S", expression):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif word in BINDS or not re.match(r"[0-9A-Za-z]", token):
                break
            else:
                out.append(token.rstrip(".:"))
                operand_next = False
        elif word in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[word]:
                out.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator without its right side
    return out + [x for x in reversed(waiting) if x != "("]


def permits(expression: list[str]) -> bool | None:
    """Whether a postfix expression leaves a way to closed reuse; null if a licence is unknown and decides it."""
    stack: list[bool | None] = []
    for token in expression:
        if token not in BINDS:
            stack.append(FAMILIES.get(family(token) or ""))
            continue
        if len(stack) < 2:
            return None
        right, left = stack.pop(), stack.pop()
        if token == "with":  # the right side names an exception, such as linking
            stack.append(None if left is None else True)
        elif token == "or":
            stack.append(True if True in (left, right) else None if None in (left, right) else False)
        else:
            stack.append(False if False in (left, right) else None if None in (left, right) else True)
    return stack[0] if len(stack) == 1 else None


@lru_cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, phrases in (("notice", NOTICES), ("mention", MENTIONS), ("tag", {TAG: ""})):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """The result columns of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    labels: dict[str, set[str]] = {kind: set() for kind in WEIGHTS}
    places: list[int] = []
    at = word = 0
    for end, (kind, label, length) in _automaton().iter(line):
        labels[kind].add(label)
        if kind == "mention":
            start = end - length + 1
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(word)
    expressions, verdicts = [], []
    if labels["tag"]:
        labels["tag"].clear()
        for match in TAG_IN_TEXT.finditer(text or ""):
            if order := postfix(match[1]):
                expressions.append(" ".join(order))
                verdicts.append(permits(order))
                labels["tag"] |= {f for x in order if x not in BINDS and (f := family(x))}
    doubt = 1.0
    for kind, weight in WEIGHTS.items():
        doubt *= 1 - weight if labels[kind] else 1
    verdict = False if False in verdicts else None if None in verdicts or not verdicts else True
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(labels["mention"])), ",".join(sorted(set().union(*labels.values()))),
        "; ".join(expressions) or None, verdict, round(1 - doubt, 6),
    )


def scan_licences(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document with its licence labels, expression and confidence.

    A null text counts as empty and gives no labels and score 0.  Repeated
    rows are scanned each on its own; other columns are ignored.  No data
    moves between tasks, and a task holds one batch of texts.
    """
    rows = in_small_batches(docs).select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    names = [x.split()[0] for x in RESULT.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "double": pa.float64()}[x.split()[1]]
             for x in RESULT.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(x.as_py()) for x in batch.column("text")]
            columns = list(zip(*found)) if found else [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["key", *names])

    return rows.mapInArrow(run, f"key {key_type}, {RESULT}").withColumnRenamed("key", key)
