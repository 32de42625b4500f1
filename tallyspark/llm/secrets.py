"""Find credentials in texts: fixed patterns, and formats learned from labelled examples.

Three base patterns mark assignments (``token = "..."``), access keys and long
hexadecimal strings. Their matches in the corpus are the labelled credentials from
which one probabilistic automaton per kind is inferred: the examples form a prefix
tree, whose states are merged while their continuation frequencies are
statistically compatible. Every other token that mixes letters and digits, and is as long
as the shortest labelled value (8 characters) or longer, is then scored by how much likelier
its format is under an automaton than under chance, and kept as a ``format`` span when it
wins clearly.

The examples are a sample of at most ``max_examples`` distinct strings per kind,
the ones with the smallest hashes; everything else covers all texts in full. Null texts
count as empty. Without examples only the base patterns are used. Positions are
in characters, the end exclusive.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict, deque

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.shipping import ship_by_value
from tallyspark.session import stable_checkpoint

KINDS = ("assign", "access", "hex", "format")
# Patterns of the base kinds. An assignment whose value is too short is skipped as a whole;
# the other two are single runs, so their least length (16 and 32) stands in the pattern.
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
MIN_VALUE = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Cheap test for texts that can hold a base match or a token with a digit.
HINT = r"[0-9]|(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z]{12}|[a-f]{32}"
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_VALUE},}}")
SPAN = "struct<kind:string,start:int,end:int,value:string>"
ALPHABET = 64


def _base_spans(text: str) -> list[tuple[str, int, int, str]]:
    out = [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    out += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    return out + [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]


def _in_order(span: tuple[str, int, int, str]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


class Automaton:
    """A probabilistic automaton inferred from example strings by state merging."""

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]  # "" counts the strings that end here
        for text in examples:
            state = 0
            for c in text:
                self.count[state][c] += 1
                if c not in self.next[state]:
                    self.next[state][c] = len(self.next)
                    self.next.append({})
                    self.count.append(defaultdict(int))
                state = self.next[state][c]
            self.count[state][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_all()

    def _compatible(self, a: int, b: int) -> bool:
        """Whether both states continue alike, by Hoeffding's bound, here and below."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if not n or not m:
                continue
            gap = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for c in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a].get(c, 0) / n - self.count[b].get(c, 0) / m) > gap:
                    return False
            if gap < 1:  # below states this rare nothing can differ
                pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, a: int, b: int) -> list[tuple[int, str]]:
        """Add the tree below b to a; returns the links that are new."""
        pairs, new = [(a, b)], []
        while pairs:
            a, b = pairs.pop()
            for c, n in self.count[b].items():
                self.count[a][c] += n
            for c, child in self.next[b].items():
                if c in self.next[a]:
                    pairs.append((self.next[a][c], child))
                else:
                    self.next[a][c] = child
                    new.append((a, c))
        return new

    def _merge_all(self) -> None:
        """Visit states from the start outwards; each joins the first compatible state kept, or is kept."""
        kept, links = {0: None}, deque((0, c) for c in sorted(self.next[0]))
        while links:
            parent, c = links.popleft()
            state = self.next[parent][c]
            if state in kept:
                continue
            twin = next((k for k in kept if self._compatible(k, state)), None)
            if twin is None:
                kept[state] = None
                links += [(state, d) for d in sorted(self.next[state])]
            else:
                self.next[parent][c] = twin
                links += [(a, d) for a, d in self._fold(twin, state) if a in kept]

    def log_likelihood(self, text: str) -> float:
        """Natural logarithm of the string's smoothed probability, its end included."""
        state, total = 0, 0.0
        for c in [*text, ""]:
            n = sum(self.count[state].values()) if state is not None else 0
            seen = self.count[state].get(c, 0) if state is not None else 0
            total += math.log((seen + 0.01) / (n + 0.01 * (ALPHABET + 1)))
            state = self.next[state].get(c) if state is not None and c else None
        return total


def _spans(texts: pa.Array, automata: list[Automaton], margin: float) -> pa.Array:
    maybe = pc.match_substring_regex(pc.fill_null(texts, ""), HINT).to_pylist()
    out = []
    for text, check in zip(texts, maybe):
        if not check:
            out.append([])
            continue
        text = text.as_py()
        spans = base = _base_spans(text)
        for m in TOKEN.finditer(text) if automata else ():
            mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
            if mixed and all(m.end() <= s[1] or m.start() >= s[2] for s in base):
                chance = -math.log(ALPHABET + 1) * (len(m[0]) + 1)
                if max(a.log_likelihood(m[0]) for a in automata) - chance > margin * len(m[0]):
                    spans = [*spans, ("format", m.start(), m.end(), m[0])]
        spans = sorted(spans, key=_in_order)
        out.append([dict(zip(("kind", "start", "end", "value"), s)) for s in spans])
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])))


def base_secrets(text: Column) -> Column:
    """Matches of the base patterns: array of (kind, start, end, value)."""
    return F.arrow_udf(lambda texts: _spans(texts, [], 0.0), f"array<{SPAN}>")(text)


def learn_formats(docs: DataFrame, max_examples: int = 2000, min_examples: int = 20) -> list[Automaton]:
    """One automaton per base kind that has enough labelled credentials in ``docs``."""
    labelled = stable_checkpoint(
        docs.select(F.explode(base_secrets(F.col("text"))).alias("s")).select("s.kind", "s.value").distinct())
    automata = []
    for kind in KINDS[:3]:
        rows = labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(max_examples).collect()
        if len(rows) >= min_examples:
            automata.append(Automaton([r["value"] for r in rows]))
    return automata


def find_secrets(text: Column, automata: list[Automaton], margin: float = 0.7) -> Column:
    """Base matches and tokens whose format an automaton prefers to chance by ``margin`` nats a character."""
    return F.arrow_udf(lambda texts: _spans(texts, automata, margin), f"array<{SPAN}>")(text)


ship_by_value(__name__)
