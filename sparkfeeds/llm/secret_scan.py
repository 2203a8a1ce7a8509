"""Secrets in texts: known patterns, and literals assigned to names that ask for secrecy.

The second part reads source and configuration syntax: it splits a text into tokens, takes
``name = expression`` and ``name: expression`` as assignments, follows names to the literals
assigned to them earlier, and scores every literal by the names it reaches.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm import text_batches as tb

#: Pattern kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of 16 or more is the same as a whole run of at least 16: matching is greedy.
_HEX = re.compile(r"[0-9a-f]{16,}")

#: How strongly a part of a name suggests that its value is secret.
NAME_WEIGHTS = {
    "password": 3.0,
    "passwd": 3.0,
    "passphrase": 3.0,
    "pwd": 3.0,
    "secret": 3.0,
    "credential": 2.5,
    "credentials": 2.5,
    "token": 2.5,
    "apikey": 3.0,
    "private": 1.5,
    "auth": 1.5,
    "access": 1.0,
    "api": 1.0,
    "key": 1.0,
    "signing": 1.0,
    "encryption": 1.0,
}
#: Words in a literal that show that it stands in for a secret.
PLACEHOLDERS = ("example", "changeme", "change_me", "placeholder", "your", "dummy", "xxxx", "****", "<", "${", "{{")
#: A literal counts as a secret from this score on.
THRESHOLD = 4.5
MIN_LITERAL = 8

_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+')"""
    r"""|(?P<name>[A-Za-z_$][\w$]*+(?:[.-][A-Za-z_$][\w$]*+)*+)"""
    r"""|(?P<assign>:=|=>|=(?!=)|:(?!:))"""
    r"""|(?P<join>\+)"""
    r"""|(?P<end>[\n;,{}()\[\]])"""
    r"""|(?P<bare>[^\s"';,{}()\[\]]++)""",
    re.ASCII,
)
#: An unquoted value goes on to white space, or to a separator with the next assignment behind it.
_RUN = re.compile(r"""[^\S\n]*+(?P<run>[^\s"'`(){}\[\],;&][^\s,;&]*+(?:[,;&](?!["']?[A-Za-z_][\w.-]*+["']?[:=])[^\s,;&]*+)*+)""")
#: Code rather than a value: a call, or something with a string in it.
_CODE = re.compile(r"""[A-Za-z_$][\w$.]*+\([^)]*+\)?$|[A-Za-z]{1,2}["'`]|.*?[=:(+,\[{]["'`]""")
#: An assignment inside a run, as in ``note: password=...``; signs at its end are padding.
_INNER = re.compile(r"[=:](?![=:]*$)")
#: Behind a whole value: the end of the line, a separator or a comment.
_AFTER = re.compile(r"[^\S\n]*+(?:\Z|[\n,;&)}\]])|[^\S\n]++(?:#|//|--|/\*|<!--)")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_weight(name: str) -> float:
    """How much a name asks for secrecy: the sum over its parts (dbPassword, api-key, AUTH_TOKEN)."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    return sum(NAME_WEIGHTS.get(p, 0.0) for p in dict.fromkeys(parts))


def literal_weight(value: str) -> float:
    """How much a literal looks random: bits per character, less for placeholders and plain words."""
    if len(value) < MIN_LITERAL or any(c.isspace() for c in value):
        return -10.0
    if any(p in value.lower() for p in PLACEHOLDERS):
        return -10.0
    counts = Counter(value)
    bits = -sum(c / len(value) * math.log2(c / len(value)) for c in counts.values())
    mixed = any(c.isdigit() for c in value) + any(c.isupper() for c in value) + any(c.islower() for c in value)
    return min(bits, 4.0) / 2 + (0.5 * (mixed - 1) if mixed > 1 else -0.5)


def _unquoted_value(text: str, at: int) -> tuple[int, int, str] | None:
    """The run up to white space behind an assignment sign, if it is the whole value and not code."""
    match = _RUN.match(text, at)
    if match is None or _CODE.match(match["run"]):
        return None
    value = match["run"]
    surplus = {close: value.count(close) - value.count(opening) for opening, close in ("()", "{}", "[]")}
    length = len(value)
    while length and (value[length - 1] in ",;" or surplus.get(value[length - 1], 0) > 0):
        length -= 1
        if value[length] in surplus:
            surplus[value[length]] -= 1
    value = value[:length]
    start = match.start("run")
    return (start, start + len(value), value) if value and _AFTER.match(text, start + len(value)) else None


def assigned_literals(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, literal, name) for every literal that is given to a name asking for secrecy.

    A string after an assignment sign belongs to the name before it, also when it is joined
    with others by + or follows on another name; a name on the right-hand side stands for
    the literals it was given last. An unquoted value goes on to the next white space and
    counts only if it is the whole value; more words behind it make it prose, a comment does not.
    """
    found: list[tuple[int, int, str, str]] = []
    known: dict[str, list[tuple[int, int, str]]] = {}
    before: str | None = None  # the name that an assignment sign would assign to
    target: str | None = None
    values: list[tuple[int, int, str]] = []
    unquoted = False  # ``values`` is one unquoted word so far

    def close() -> None:
        if target is not None and values:
            known[target] = list(dict.fromkeys(values))
            if name_weight(target):
                found.extend((*v, target) for v in known[target])

    at = 0
    code_until = 0  # up to here an assigned run was left to the tokens
    while match := _TOKEN.search(text, at):
        kind, token, at = match.lastgroup, match[0], match.end()
        if kind == "assign":
            if before is not None:
                if not unquoted:
                    close()
                # In a: b = "c" the value belongs to the nearest name.
                target, values, before, unquoted = before, [], None, False
                secret = name_weight(target) > 0
                if secret or at >= code_until:
                    value = _unquoted_value(text, at)
                    if value and value[2] not in known and (secret or not _INNER.search(value[2])):
                        values, at = [value], value[1]
                        close()
                        target, values = None, []
                    elif value:
                        code_until = value[1]
        elif kind == "string":
            inside = (match.start() + 1, match.end() - 1, token[1:-1])
            if target is not None:
                values.append(inside)
            before = token[1:-1]
        elif kind in ("name", "bare"):
            if unquoted:
                values, unquoted = [], False
                target = None
            elif target is not None and token in known:
                values.extend(known[token])
            elif target is not None and not values:
                values, unquoted = [(match.start(), match.end(), token)], True
            before = token if kind == "name" else None
        elif kind == "end":
            close()
            before, target, values, unquoted = None, None, [], False
    close()
    return found


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of the pattern kinds; matches that are too short are dropped."""
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    return spans


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) in code points of every secret, by start, then kind in the order of KINDS.

    Kind "literal" holds assigned literals that no pattern touches.
    """
    spans = pattern_spans(text)
    if "=" in text or ":" in text:
        scores: dict[tuple[int, int], float] = {}
        for start, end, literal, name in assigned_literals(text):
            score = name_weight(name) + literal_weight(literal)
            scores[start, end] = max(scores.get((start, end), 0.0), score)
        spans.sort()
        starts = [s for s, _, _ in spans]
        reach = list(accumulate((e for _, _, e in spans), max))
        for (start, end), score in scores.items():
            before = bisect_left(starts, end)
            if score >= THRESHOLD and not (before and reach[before - 1] > start):
                spans.append((start, "literal", end))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def _joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: how many secrets of each pattern kind, and all spans.

    ``spans`` lists kind:start:end, comma-joined; base_sha256 is the digest of the same list
    without kind "literal". NULL and empty texts have none. Other columns are ignored;
    repeated rows are scanned each.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_literal", "base_sha256", "spans"]

    def row(text: str) -> tuple:
        spans = secret_spans(text)
        counts = Counter(kind for _, kind, _ in spans)
        base = _joined([s for s in spans if s[1] != "literal"])
        return (*(counts[k] for k in KINDS), hashlib.sha256(base.encode()).hexdigest(), _joined(spans))

    def run(batches):
        for batch in batches:
            texts = tb.text_column(batch.column(1))
            for low in range(0, len(texts), 256):
                rows = [row(t) for t in texts.slice(low, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, 256), *(pa.array(c) for c in zip(*rows))], names
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, n_literal bigint, base_sha256 string, spans string",
    )
