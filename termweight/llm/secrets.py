"""Secrets in texts: known patterns, and formats learned from credentials.

Patterns find assignments, access keys and long hexadecimal runs. What they
find also teaches the shape of credentials: a prefix tree of labelled values is
folded into a probabilistic automaton by merging states whose continuations
are statistically compatible, and every other long token of a text is scored by
how likely such an automaton writes it.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweight.llm.text import utf8

KINDS = ("assign", "access", "hex", "format")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
_INNER_CAPITAL = re.compile(r"[a-z][A-Z]")

# Classes of characters, with their sizes; any other character is its own class.
_CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
_CLASS_OF = {ord(c): k for k, members in _CLASSES.items() for c in members}


def base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """kind, start, end (code points, end exclusive) and value of what the
    patterns find, by start and then kind. Matches of one kind do not overlap."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, taken: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Tokens of 6 or more characters that do not touch the spans in ``taken``
    and are no plain words or numbers: they hold letters and digits, or a capital
    after a small letter."""
    free = []
    for m in _CANDIDATE.finditer(text):
        token = m[0]
        if token.islower() and token.isalpha():
            continue
        if not _INNER_CAPITAL.search(token) and not (any(map(str.isdigit, token)) and any(map(str.isalpha, token))):
            continue
        if all(m.end() <= start or end <= m.start() for _, start, end, _ in taken):
            free.append(("format", m.start(), m.end(), token))
    return free


class FormatAutomaton:
    """A deterministic probabilistic automaton over character classes."""

    def __init__(self, values: list[str], alpha: float = 0.05) -> None:
        self.visits, self.ends, self.steps = [0], [0], [{}]
        self.counts: list[dict[str, int]] = [defaultdict(int)]
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        for value in values:
            state = 0
            for symbol in value.translate(_CLASS_OF):
                self.visits[state] += 1
                self.counts[state][symbol] += 1
                if symbol not in self.steps[state]:
                    self.steps[state][symbol] = len(self.visits)
                    self.visits.append(0)
                    self.ends.append(0)
                    self.steps.append({})
                    self.counts.append(defaultdict(int))
                state = self.steps[state][symbol]
            self.visits[state] += 1
            self.ends[state] += 1
        self._merge_states()

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states continue alike, by Hoeffding's bound, at any depth."""
        open_pairs = [(a, b)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if self._differ(self.counts[a].get(symbol, 0), n, self.counts[b].get(symbol, 0), m):
                    return False
                if symbol in self.steps[a] and symbol in self.steps[b]:
                    open_pairs.append((self.steps[a][symbol], self.steps[b][symbol]))
        return True

    def _fold(self, into: int, state: int) -> None:
        """Adds the tree below ``state`` to the automaton at ``into``."""
        open_pairs = [(into, state)]
        while open_pairs:
            into, state = open_pairs.pop()
            self.visits[into] += self.visits[state]
            self.ends[into] += self.ends[state]
            for symbol, count in self.counts[state].items():
                self.counts[into][symbol] += count
            for symbol, target in self.steps[state].items():
                if symbol in self.steps[into]:
                    open_pairs.append((self.steps[into][symbol], target))
                else:
                    self.steps[into][symbol] = target

    def _merge_states(self) -> None:
        kept = [0]
        while True:
            known = set(kept)
            edges = ((t, s, symbol) for s in kept for symbol, t in self.steps[s].items() if t not in known)
            edge = min(edges, default=None)
            if edge is None:
                return
            state, source, symbol = edge
            for other in kept:
                if self._compatible(other, state):
                    self.steps[source][symbol] = other
                    self._fold(other, state)
                    break
            else:
                kept.append(state)

    def likelihood(self, value: str) -> float:
        """Mean natural-log probability per character, the end included; what was
        never seen has a small chance."""
        state, total = 0, 0.0
        for symbol in value.translate(_CLASS_OF):
            n, count = self.visits[state], self.counts[state].get(symbol, 0)
            total += math.log((count + 0.01) / (n + 1)) - math.log(len(_CLASSES.get(symbol, " ")))
            if symbol not in self.steps[state]:
                return min(total, -12.0 * len(value)) / (len(value) + 1)
            state = self.steps[state][symbol]
        return (total + math.log((self.ends[state] + 0.01) / (self.visits[state] + 1))) / (len(value) + 1)


class CredentialFormats:
    """One automaton per labelled kind and one of other tokens. A value is a
    credential if a kind's automaton finds it as likely as nearly all of that
    kind's own examples, and likelier than the automaton of other tokens."""

    def __init__(self, labelled: list[tuple[str | None, str]]) -> None:
        by_kind = defaultdict(list)
        for kind, value in sorted(labelled, key=lambda row: (row[0] or "", row[1])):
            by_kind[kind].append(value)
        others = by_kind.pop(None, [])
        self.others = FormatAutomaton(others) if others else None
        self.kinds = {}
        for kind, values in by_kind.items():
            automaton = FormatAutomaton(values)
            scores = sorted(map(automaton.likelihood, values))
            self.kinds[kind] = automaton, scores[len(scores) // 50]

    def is_credential(self, value: str) -> bool:
        usual = self.others.likelihood(value) if self.others else -math.inf
        return any((x := a.likelihood(value)) >= least and x > usual for a, least in self.kinds.values())


_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, base spans and candidate tokens of every text; null counts as empty."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "value")
        for batch in batches:
            base, free = [], []
            for raw in batch["text"]:
                text = str(raw, "utf-8", "replace")
                spans = base_spans(text)
                base.append([dict(zip(names, s)) for s in spans])
                free.append([dict(zip(names, s)) for s in candidates(text, spans)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": base, "free": free})

    return docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text")).mapInPandas(
        found, f"doc_id bigint, base array<{_SPAN}>, free array<{_SPAN}>"
    )


def examples(scanned: DataFrame, per_kind: int = 300) -> list[tuple[str | None, str]]:
    """At most ``per_kind`` distinct values of each kind to learn formats from,
    picked by hash: what the patterns found, and other tokens as kind None."""
    spans = scanned.select(F.explode(F.concat("base", "free")).alias("s")).select("s.kind", "s.value").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    rows = spans.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_kind)
    return [(None if r["kind"] == "format" else r["kind"], r["value"]) for r in rows.collect()]


def find_secrets(docs: DataFrame, labelled: list[tuple[str | None, str]] | None = None) -> DataFrame:
    """Per document: n_assign, n_access, n_hex, base_sha256 (of the base spans
    as kind:start:end, comma-joined) and spans (base and learned ones, joined
    likewise). ``labelled`` holds (kind, value) credentials, kind None for other
    tokens; without it, the patterns' own finds are the examples. Texts are
    scanned again for learning, so that no credential is written to a file of
    the shared folder."""
    scanned = scan(docs)
    formats = CredentialFormats(examples(scanned) if labelled is None else labelled)

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        text = lambda spans: ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)
        for batch in batches:
            rows = []
            for doc_id, base, free in zip(batch["doc_id"], batch["base"], batch["free"]):
                kinds = [s["kind"] for s in base]
                every = [*base, *(s for s in free if formats.is_credential(s["value"]))]
                every.sort(key=lambda s: (s["start"], KINDS.index(s["kind"])))
                digest = hashlib.sha256(text(base).encode()).hexdigest()
                rows.append((doc_id, *map(kinds.count, KINDS[:3]), digest, text(every)))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    names = [column.split()[0] for column in schema.split(", ")]
    return scanned.mapInPandas(joined, schema)
