"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of a labelled sample. A text is
parsed greedily into the longest phrases that the automaton knows; the language whose
automaton needs the fewest phrases per character wins. Parsing runs in numpy over many
stretches of text side by side, one character of each at a time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.texts import map_texts

UNDETERMINED = "und"
SCHEMA = "lang_pred string, score double"


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``; state 0 starts."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in following[p]:
            following[p][c] = new
            p = link[p]
        if p >= 0:
            q = following[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and following[p].get(c) == q:
                    following[p][c] = copy
                    p = link[p]
        last = new
    return following


def parsing_table(codes: list[int], alphabet: int) -> np.ndarray:
    """The automaton as one table: from 2 * state * alphabet + 2 * code to the next state in the same form.

    An odd entry says that no phrase goes on with this character, so a new phrase begins with it. Code 0
    stands for characters that the language hardly uses: each of them is a phrase of its own.
    """
    following = suffix_automaton(codes)
    table = np.zeros((len(following), alphabet), np.int32)
    begin = np.array([following[0].get(c, 0) for c in range(alphabet)], np.int32)
    table[:] = begin * 2 * alphabet + 1
    for state, steps in enumerate(following):
        for c, to in steps.items():
            table[state, c] = to * 2 * alphabet
    table[:, 0] = 1
    return table.ravel()


class LanguageModel:
    """One parsing table per language over the ``max_alphabet`` characters that its sample uses most."""

    def __init__(self, samples: dict[str, str], max_alphabet: int = 63):
        self.languages = sorted(samples)
        self.codes, self.tables = [], []
        for name in self.languages:
            text = samples[name].lower()
            points, counts = np.unique(self.points(text), return_counts=True)
            common = np.sort(points[np.argsort(-counts, kind="stable")[:max_alphabet]])
            codes = np.zeros(65536, np.int32)
            codes[common] = np.arange(1, len(common) + 1)
            self.codes.append(codes)
            self.tables.append(parsing_table(codes[self.points(text)].tolist(), len(common) + 1))

    @staticmethod
    def points(text: str) -> np.ndarray:
        """The code points of a text in lower case; those beyond the basic plane count as one character."""
        return np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32), 65535).astype(np.int32)

    def phrases(self, texts: list[str], stretch: int = 256) -> np.ndarray:
        """Phrases per text and language. Every stretch of a long text is parsed on its own."""
        encoded = [self.points(t) for t in texts]
        sizes = np.array([len(e) for e in encoded], np.int64)
        lanes = -(-sizes // stretch)
        owner = np.repeat(np.arange(len(texts)), lanes)
        grid = np.full(int(lanes.sum()) * stretch, -1, np.int32)
        first = np.cumsum(lanes) - lanes
        for e, at in zip(encoded, first * stretch, strict=True):
            grid[at : at + len(e)] = e
        grid = grid.reshape(-1, stretch)
        filled = (grid >= 0).sum(axis=1)
        order = np.argsort(-filled, kind="stable")
        steps = np.ascontiguousarray(grid[order].T)
        active = len(order) - np.searchsorted(np.sort(filled), np.arange(stretch), side="right")
        out = np.zeros((len(texts), len(self.languages)))
        for k, (codes, table) in enumerate(zip(self.codes, self.tables, strict=True)):
            state, count = np.zeros(len(order), np.int32), np.ones(len(order), np.int32)
            for step, n in zip(steps, active, strict=True):
                if not n:
                    break
                to = table[(state[:n] >> 1) + codes[step[:n]]]
                count[:n] += to & 1
                state[:n] = to & ~1
            out[:, k] = np.bincount(owner[order], count, minlength=len(texts))
        return out

    def predict(self, texts: list) -> dict[str, list]:
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if known:
            phrases = self.phrases([texts[i] for i in known])
            ranked = np.sort(phrases, axis=1)
            second = ranked[:, 1] if ranked.shape[1] > 1 else 2 * ranked[:, 0]
            for i, best, margin in zip(known, phrases.argmin(axis=1), 1 - ranked[:, 0] / second, strict=True):
                names[i], scores[i] = self.languages[best], float(margin)
        return {"lang_pred": names, "score": scores}


def learn_languages(
    labelled: DataFrame, *, text: str = "text", lang: str = "lang", max_texts: int = 80, chars_per_text: int = 500
) -> LanguageModel:
    """Learn from a bounded sample: one stretch of at most ``chars_per_text`` characters from ``max_texts`` texts of each language.

    A stretch may lie anywhere in its text. Hashes of the texts choose both, so the same rows always give the same model.
    Rows without text or language are not used.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and trim(text) <> ''")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    places = F.greatest(F.length("text") - chars_per_text + 1, F.lit(1))
    sample = (
        rows.select("lang", F.substring("text", F.pmod(F.xxhash64("text"), places).cast("int") + 1, chars_per_text).alias("text"))
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= max_texts)
        .orderBy("lang", "rank")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel({name: "\n".join(parts) for name, parts in texts.items()})


def identify_language(rows: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the columns of ``rows`` but for the text, ``lang_pred`` and ``score`` (0 to 1: how many
    fewer phrases the winner needs than the runner-up). A text that is null or has no letter, or
    any text under a model without languages, is ``und`` with score 0. Ties go to the first name.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return map_texts(rows, lambda texts: shared.value.predict(texts), SCHEMA, text=text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that the model is judged on and never learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
