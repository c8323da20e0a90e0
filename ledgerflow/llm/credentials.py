"""Finding secrets in texts: fixed patterns, and credential formats learned from what they find.

The patterns label credentials in the corpus. From a bounded sample of them, a probabilistic
automaton is inferred per kind: a prefix tree of character classes whose statistically
compatible states are merged. Every other long token is then scored by how well a learned
format explains it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.texts import map_texts, written

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_SPAN = "struct<start: int, rank: int, end: int, value: string>"
FOUND = f"base array<{_SPAN}>, others array<{_SPAN}>"

# Character classes, the symbols of the automata; any other character stands for itself.
_CLASSES = str.maketrans(
    {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"),
     **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")}
)


def find_spans(text: str | None) -> tuple[list[dict], list[dict]]:
    """Spans that the patterns find, and the other tokens that could be credentials."""
    if not text:
        return [], []
    span = lambda kind, m, value: {"start": m.start(), "rank": KINDS.index(kind), "end": m.end(), "value": value}
    base = [span("assign", m, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    base += [span("access", m, m[0]) for m in _ACCESS.finditer(text)]
    base += [span("hex", m, m[0]) for m in _HEX.finditer(text)]
    others = [
        span("format", m, m[0])
        for m in _TOKEN.finditer(text)
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
        and not any(b["start"] < m.end() and m.start() < b["end"] for b in base)
    ]
    return base, others


class FormatAutomaton:
    """A probabilistic automaton over character classes, inferred from examples.

    States of the examples' prefix tree are merged while the frequencies of what follows them
    agree within Hoeffding's bound at confidence 1 - ``alpha``.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.steps: list[dict[str, int]] = [{}]
        self.passes: list[dict[str, int]] = [{}]
        self.ends = [0]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for example in examples:
            at = 0
            for c in example.translate(_CLASSES):
                self.passes[at][c] = self.passes[at].get(c, 0) + 1
                if c not in self.steps[at]:
                    self.steps[at][c] = len(self.steps)
                    self.steps.append({})
                    self.passes.append({})
                    self.ends.append(0)
                at = self.steps[at][c]
            self.ends[at] += 1
        self._merge()
        scores = sorted(self.score(x) for x in examples)
        # All but the least likely hundredth of the examples score this much or more.
        self.least = scores[len(scores) // 100] if scores else math.inf

    def visits(self, state: int) -> int:
        return self.ends[state] + sum(self.passes[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.visits(a), self.visits(b)
            if not n or not m:
                continue
            bound = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for c in self.passes[a].keys() | self.passes[b].keys():
                if abs(self.passes[a].get(c, 0) / n - self.passes[b].get(c, 0) / m) > bound:
                    return False
                if c in self.steps[a] and c in self.steps[b]:
                    pairs.append((self.steps[a][c], self.steps[b][c]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.ends[a] += self.ends[b]
            for c, n in self.passes[b].items():
                self.passes[a][c] = self.passes[a].get(c, 0) + n
                if c in self.steps[a]:
                    pairs.append((self.steps[a][c], self.steps[b][c]))
                else:
                    self.steps[a][c] = self.steps[b][c]

    def _merge(self) -> None:
        settled = [0]
        while True:
            open_ = [(s, c, t) for s in settled for c, t in self.steps[s].items() if t not in settled]
            if not open_:
                return
            parent, symbol, state = max(open_, key=lambda x: (self.visits(x[2]), -x[2]))
            for other in settled:
                if self._compatible(other, state):
                    self.steps[parent][symbol] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)

    def score(self, token: str) -> float:
        """Mean log2 likelihood per symbol, the end included; minus infinity if a step is unknown."""
        at, total = 0, 0.0
        for c in token.translate(_CLASSES):
            if c not in self.steps[at]:
                return -math.inf
            total += math.log2(self.passes[at][c] / self.visits(at))
            at = self.steps[at][c]
        return (total + math.log2(self.ends[at] / self.visits(at))) / (len(token) + 1) if self.ends[at] else -math.inf

    def accepts(self, token: str) -> bool:
        return self.score(token) >= self.least


def learn_formats(found: DataFrame, max_examples: int = 1000, max_length: int = 128) -> list[FormatAutomaton]:
    """One automaton per kind, from at most ``max_examples`` distinct labelled credentials of each.

    They are those with the smallest hashes, so the same rows give the same automata. Credentials
    longer than ``max_length`` are not learned from.
    """
    labelled = found.select(F.explode("base").alias("b")).select("b.rank", "b.value")
    automata = []
    for rank in range(len(KINDS) - 1):
        values = labelled.where((F.col("rank") == rank) & (F.length("value") <= max_length)).select("value").distinct()
        sample = values.orderBy(F.xxhash64("value"), "value").limit(max_examples).collect()
        if sample:
            automata.append(FormatAutomaton([r["value"] for r in sample]))
    return automata


def _joined(spans) -> F.Column:
    kinds = F.array(*map(F.lit, KINDS))
    name = lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(F.array_sort(spans), name), ",")


def scan_secrets(rows: DataFrame, *, text: str = "text") -> DataFrame:
    """Find the secrets of every whole text.

    Returns the columns of ``rows`` but for the text, then ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_format`` (spans per kind), ``base_sha256`` (of the patterns' span list) and ``spans``: all
    spans as kind:start:end in code points, end exclusive, by start and then kind. Spans of learned
    formats never overlap those of the patterns. A null or empty text has none.
    """

    def scan(texts: list) -> dict[str, list]:
        base, others = zip(*map(find_spans, texts), strict=True) if texts else ((), ())
        return {"base": base, "others": others}

    found = written(map_texts(rows, scan, FOUND, text=text), "secret-spans")
    automata = rows.sparkSession.sparkContext.broadcast(learn_formats(found))

    def score(tokens: list) -> dict[str, list]:
        fits = lambda t: any(a.accepts(t["value"]) for a in automata.value)
        return {"learned": [[t for t in own if fits(t)] for own in tokens]}

    scored = map_texts(found, score, f"learned array<{_SPAN}>", text="others")
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return scored.select(
        *[c for c in rows.columns if c != text],
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.size("learned").cast("long").alias("n_format"),
        F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.concat("base", "learned")).alias("spans"),
    )
