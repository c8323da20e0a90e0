"""Quality rules that reject texts made of repeated words, phrases and lines.

Word n-grams of several lengths are compared by rolling hashes, computed in numpy for many
texts at once. For each length the measure is the share of a text's word characters that lie
inside n-grams that occurred before in it; for lines it is the share inside repeated lines.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import WORDS, map_texts

SYMBOLS = "#*$%&|<>"
_BLANK = " \t\n\v\f\r"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class RepetitionRules:
    """Limits on a text; a text beyond any of them is rejected."""

    min_words: int = 10
    # Percent of words inside five-word windows that occur twice or more.
    max_repeat_percent: int = 20
    # Share of word characters inside later copies of n-grams, by n-gram length in words.
    max_ngram_share: dict[int, float] = field(default_factory=lambda: {5: 0.15, 7: 0.13, 10: 0.10})
    # Share of characters inside lines equal to an earlier line.
    max_line_share: float = 0.20
    # Markup-like symbols per word.
    max_symbols_per_word: float = 0.1


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_ngram_share double, base_failed boolean, kept boolean"
)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key, whether it occurs twice or more, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    before = np.zeros(len(keys), bool)
    before[order[1:]] = same
    twice = before.copy()
    twice[order[:-1]] |= same
    return twice, before


def covered_words(doc: np.ndarray, n: int, rolled: np.ndarray) -> list[np.ndarray]:
    """For each word, whether it lies in an n-gram that its own text repeats, and in a later copy of one.

    ``rolled`` holds the rolling hash of the n words from each position on.
    """
    if len(doc) < n:
        return [np.zeros(len(doc), bool)] * 2
    starts = np.flatnonzero(doc[n - 1 :] == doc[: len(doc) - n + 1])
    out = []
    for chosen in repeated(rolled[starts] ^ (doc[starts].astype(np.uint64) * _SALT)):
        edges = np.zeros(len(doc) + 1, np.int64)
        edges[starts[chosen]] += 1
        edges[starts[chosen] + n] -= 1
        out.append(np.cumsum(edges[:-1]) > 0)
    return out


def measure(texts: list, rules: RepetitionRules) -> dict[str, list]:
    """The columns of ``SCHEMA`` for a list of texts."""
    words = [WORDS.findall(t) if t else [] for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(words))
    flat = list(chain.from_iterable(words))
    hashes = np.fromiter(map(hash, flat), np.int64, len(flat)).view(np.uint64)
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    doc = np.repeat(np.arange(len(texts)), n_words)
    per_text = lambda values: np.bincount(doc, values, minlength=len(texts))
    chars = per_text(lengths)

    share = np.zeros(len(texts))
    too_repetitive = np.zeros(len(texts), bool)
    repeat_words = np.zeros(len(texts), np.int64)
    rolled = hashes.copy()
    for n in range(2, max([5, *rules.max_ngram_share]) + 1):
        rolled = rolled[:-1] * _BASE + hashes[n - 1 :] if len(rolled) else rolled
        if n != 5 and n not in rules.max_ngram_share:
            continue
        all_copies, later_copies = covered_words(doc, n, rolled)
        if n == 5:
            repeat_words = per_text(all_copies).astype(np.int64)
        if n in rules.max_ngram_share:
            found = per_text(lengths * later_copies) / np.maximum(chars, 1)
            share = np.maximum(share, found)
            too_repetitive |= found > rules.max_ngram_share[n]

    dup_lines, line_share = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for i, text in enumerate(texts):
        seen, size = set(), 0
        for line in text.split("\n") if text else ():
            if line in seen:
                dup_lines[i] += 1
                size += len(line)
            elif line.strip(_BLANK):
                seen.add(line)
        line_share[i] = size / len(text) if size else 0.0
    symbols = np.array([sum(map(t.count, SYMBOLS)) if t else 0 for t in texts], np.int64)

    failed = (n_words < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * n_words)
    rejected = (
        failed | too_repetitive | (line_share > rules.max_line_share) | (symbols > rules.max_symbols_per_word * n_words)
    )
    return {
        "n_words": n_words, "word_chars": chars.astype(np.int64), "n_symbols": symbols, "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "dup_line_share": line_share, "dup_ngram_share": share,
        "base_failed": failed, "kept": ~rejected,
    }


def repetition_quality(rows: DataFrame, *, text: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """Measure the repetition in every whole text and say whether to keep it.

    Returns the columns of ``rows`` but for the text, and those of ``SCHEMA``; ``rows`` must not
    already have columns of these names. A null or empty text has no words and is rejected.
    Repeated rows are judged alike. Equal n-grams are recognised by 64-bit hashes.
    """
    rules = rules or RepetitionRules()
    return map_texts(rows, lambda texts: measure(texts, rules), SCHEMA, text=text)


def without_repetition(rows: DataFrame, *, text: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """The rows whose text the rules keep, unchanged, in one pass. Rows may have columns of any names."""
    rules = rules or RepetitionRules()
    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in rows.columns if c != text])
    judged = map_texts(rows.select(others.alias("row"), F.col(text).alias("text")), lambda texts: {"kept": measure(texts, rules)["kept"]}, "kept boolean", keep_text=True)
    return judged.where("kept").select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in rows.columns])
