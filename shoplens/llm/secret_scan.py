"""Secrets in text, found through a trigram index.

Every rule is a regular expression.  From its parse tree follows which
trigrams any match must contain, as a Boolean query: all of "aki", "kia" for
an access key; for alternatives, one set or another.  Each slice of documents
gets an index from trigram to the documents that contain it, for the trigrams
that some rule asks for.  Intersecting and uniting these postings leaves few
candidates, and only they are searched with the expression itself.  Rules
without a mandatory trigram, such as long hexadecimal runs, read every text.

The index lives as long as its slice, so nothing is shuffled or stored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.textarrays import LOWER, slices, text_bytes


@dataclass(frozen=True)
class Rule:
    """``pattern`` names a kind of secret; its match counts if ``group`` has ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?a:((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
# Formats that well-known services give their keys.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    # Only where a run of its characters begins, so that a long run is read once, not once for every "eyJ" in it.
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> frozenset[frozenset[str]] | None:
    """Sets of lower-case trigrams of which any match contains at least one whole set; None if unknown."""
    sets = {frozenset(t for run in runs for t in trigrams(run)) for runs in runs_of(_parser.parse(pattern))}
    return None if frozenset() in sets else frozenset(sets)


def trigrams(run: str) -> set[str]:
    return {run[i:i + 3] for i in range(len(run) - 2)}


def runs_of(tree) -> list[tuple[str, ...]]:
    """For each way through the expression, the literal runs that a match must contain.

    An empty string marks a place where anything may stand.
    """
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL" and value < 128:
            parts = [(chr(value).lower(),)]
        elif name == "SUBPATTERN":
            parts = runs_of(value[-1])
        elif name == "BRANCH":
            parts = [way for branch in value[1] for way in runs_of(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [("",), *runs_of(value[2])]
        elif name == "MAX_REPEAT" and value[0] == value[1] == 1:
            parts = runs_of(value[2])
        else:
            parts = [("", "")]
        ways = [(*way[:-1], way[-1] + part[0], *part[1:]) for way in ways for part in parts]
    return ways


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        self.trigrams = sorted({t for _, _, query in self.rules for sets in query or () for t in sets})
        self.codes = np.array([int.from_bytes(t.encode(), "big") for t in self.trigrams], np.uint32)

    def postings(self, data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """For each trigram that a rule asks for, the texts that contain it."""
        if len(data) < 3 or not len(self.codes):
            return {}
        text = LOWER[data].astype(np.uint32)
        codes = text[:-2] << 16 | text[1:-1] << 8 | text[2:]
        wanted = np.zeros(1 << 24, bool)
        wanted[self.codes] = True
        at = np.flatnonzero(wanted[codes])
        document = np.searchsorted(bounds, at, "right") - 1
        inside = at + 3 <= bounds[document + 1]
        codes, document = codes[at[inside]], document[inside]
        return {t: np.unique(document[codes == c]) for t, c in zip(self.trigrams, self.codes)}

    def candidates(self, query, postings: dict[str, np.ndarray], texts: pa.Array, rule: Rule) -> np.ndarray:
        if query is None:  # read every text; a plain scan for a long enough run comes first where there is one
            if m := re.fullmatch(r"(\[[^]]+\])\+", rule.pattern):
                found = pc.match_substring_regex(texts, f"{m[1]}{{{rule.least}}}")
                return np.flatnonzero(pc.fill_null(found, False).to_numpy(zero_copy_only=False))
            return np.arange(len(texts))
        found = []
        for needed in query:
            lists = sorted((postings.get(t, np.zeros(0, np.int64)) for t in needed), key=len)
            left = lists[0]
            for other in lists[1:]:
                left = np.intersect1d(left, other, assume_unique=True)
            found.append(left)
        return np.unique(np.concatenate(found))

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its matches as (start, number of the rule, end), ordered, in characters."""
        postings = self.postings(*text_bytes(texts))
        spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        for number, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, postings, texts, rule).tolist():
                text = texts[i].as_py() or ""
                spans[i] += [(m.start(), number, m.end()) for m in pattern.finditer(text)
                             if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(s) for s in spans]


@cache
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: every match of every rule, by start and then in the order of the rules.

    Positions count characters, the end is exclusive.  A null or empty text has
    no secrets.  Repeated rows stay repeated.
    """
    def find(batches):
        ready = scanner(rules)
        for batch in slices(batches, "text"):
            found = [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in spans]
                     for spans in ready.scan(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS_ARROW)], ["doc_id", "secrets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, secrets {SPANS}")


SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def span_text(secrets, kinds: list[str] | None = None):
    """kind:start:end of each secret, joined by commas."""
    if kinds:
        secrets = F.filter(secrets, lambda s: s.kind.isin(kinds))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by its kind in brackets.

    Overlapping secrets are replaced as one, named after the first.  ``n_chars``,
    where there is such a column, follows the new text.
    """
    def replace(batches):
        ready = scanner(rules)
        for batch in slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(ready.scan(batch.column("text"))):
                if spans:
                    texts[i] = without(texts[i], spans)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column("text").type))

    def without(text: str, spans) -> str:
        parts, end = [], 0
        for start, number, stop in spans:
            if start >= end:
                parts += [text[end:start], f"[{rules[number].kind}]"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    clean = docs.mapInArrow(replace, docs.schema)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
    return clean
