"""Secrets in documents: fixed patterns, and literals assigned to names that say they are secret.

The second part reads assignments of source code and configuration as pairs of
a name and a literal, follows names that stand for a literal defined elsewhere
in the text, and scores the literal by what its target name means.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "named")
SPANS = "array<struct<start: int, kind: string, end: int, score: double>>"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_OPERATOR = re.compile(r"(?<![:=!<>])(?::=|=>|[:=])(?![:=])")
_LITERAL = re.compile(r"""[ \t]*(?:"([^"\n]*)"|'([^'\n]*)'|(\$?\{?[A-Za-z0-9+/_.~=-]+\}?))""")
# From the colon of a typed declaration to its equals sign, such as str | None =
_DECLARED = re.compile(r"""((?:[^=:;"\n]|::)*+)(?:(?<=[ \t])=(?![=>~])|=(?=[ \t]*["']))""")
_BRACKET = re.compile(r"[\[\]<>]")
_TYPE = re.compile(r"""[&*]?(?:'\w+[ \t]+)?[A-Za-z_](?:[\w.]|::)*\??""")
_TYPE_NAME = re.compile(r"str|string|bytes|char|text|any|object|[A-Z]\w*[a-z]\w*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# How surely a word of a name marks its value as secret.
NAME_WEIGHTS = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9,
                "credentials": 0.9, "token": 0.9, "apikey": 1.0, "signature": 0.6, "auth": 0.6, "salt": 0.6, "key": 0.6}
# Names of what is known to be public, though a word of them sounds secret.
PUBLIC_WORDS = {"public", "primary", "foreign", "sort", "count", "length", "type", "name", "url", "path", "file"}


def name_weight(name: str) -> float:
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    if PUBLIC_WORDS.intersection(words):
        return 0.0
    return max((NAME_WEIGHTS.get(w, 0.0) for w in words), default=0.0)


def literal_weight(value: str) -> float:
    """0 to 1: how much a literal looks drawn at random, by the entropy of its characters and its length."""
    if len(value) < 6 or value[0] in "<$%{" or len(set(value)) < 4:
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    mixed = any(c.isdigit() for c in value) + 0.5 * (value.lower() != value)
    return min(1.0, bits / 4) * (1.0 if mixed else 0.6)


def type_end(text: str, start: int) -> int:
    """Where the literal of a typed declaration starts whose type starts at ``start``, or -1 if there is none.

    A type ends before the next single colon, so each character is read once for all colons of a text.
    """
    declared = _DECLARED.match(text, start)
    if not declared:
        return -1
    outside, depth, last = [], 0, 0
    for bracket in _BRACKET.finditer(declared[1]):
        if not depth:
            outside.append(declared[1][last:bracket.start()])
        depth += 1 if bracket[0] in "[<" else -1
        last = bracket.end()
        if depth < 0:
            return -1
    if depth:
        return -1
    outside.append(declared[1][last:])
    return declared.end() if all(_TYPE.fullmatch(part.strip(" \t")) for part in "".join(outside).split("|")) else -1


def named_literals(text: str) -> Iterator[tuple[str, str, int, int, bool, bool]]:
    """(name, value, start, end, quoted, defines) of every assignment in a text, in order.

    A typed declaration gives its name and literal.  What stands in the place of
    its type may itself be a name, as in ``env: TOKEN="..."``, so that is paired
    with the literal too.  ``defines`` is false for names of types and for results of calls.
    """
    last_end = -1
    for operator in _OPERATOR.finditer(text):
        end = operator.start()
        while end and text[end - 1] in " \t\"'])":
            end -= 1
        start = end
        while start and (text[start - 1].isalnum() or text[start - 1] in "_-."):
            start -= 1
        of_type = operator.end() == last_end and _TYPE_NAME.fullmatch(text, start, end)
        typed = type_end(text, operator.end()) if operator[0] == ":" and start < end else -1
        last_end = max(last_end, typed)
        literal = start < end and (typed > 0 and _LITERAL.match(text, typed) or _LITERAL.match(text, operator.end()))
        if literal:
            group = literal.lastindex
            called = group == 3 and text.startswith(("(", "["), literal.end())
            yield text[start:end], literal[group], *literal.span(group), group < 3, not (of_type or called)


def assigned_secrets(text: str, threshold: float) -> list[tuple[int, str, int, float]]:
    """Spans of literals whose target names, their own or those they are passed on to, mark them as secret.

    A name that is passed on stands for its latest literal before that place, or
    for its first one if it is only defined later.  Bare words without a digit are
    taken for expressions and leave the last literal in place.
    """
    pairs = list(named_literals(text))
    first, latest = {}, {}
    for name, *literal, defines in pairs:
        if defines:
            first.setdefault(name, literal)
    ends = {}

    def followed(literal: list) -> list:
        """The literal that a name in the place of one stands for; every name is followed once."""
        path = []
        while not literal[3] and (source := literal[0].strip("${}")) in first:
            known = source in ends
            literal = ends.setdefault(source, first[source])
            if known:
                break
            path.append(source)
        ends.update(dict.fromkeys(path, literal))
        return literal

    found = {}
    for name, *literal, defines in pairs:
        if not literal[3]:
            literal = latest.get(literal[0].strip("${}"), literal)
        value, start, end, quoted = literal
        if defines and (name not in latest or quoted or any(c.isdigit() for c in value)):
            latest[name] = literal
        weight = name_weight(name)
        if weight:
            value, start, end, quoted = followed(literal)
        score = weight * literal_weight(value)
        if score >= threshold:
            found[start, end] = max(score, found.get((start, end), 0.0))
    return [(start, "named", end, score) for (start, end), score in found.items()]


def secret_spans(text: str, threshold: float) -> list[tuple[int, str, int, float]]:
    spans = [(m.start(), "access", m.end(), 1.0) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), "hex", m.end(), 1.0) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), "assign", m.end(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        spans += assigned_secrets(text, threshold)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """(doc_id, spans) for every row; spans are ordered by start, then kind, and count in characters.

    Kinds are assign (a secret name with a value of 6 or more characters), access
    (access key ids), hex (24 or more hexadecimal digits) and named (literals
    that reach ``threshold`` by their target names).  A null text has no spans.  The secrets
    themselves are not returned.  Rows that repeat an id are scanned each on their own.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()),
                                   ("score", pa.float64())]))
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end", "score"), s, strict=True))
                      for s in secret_spans(text.as_py() or "", threshold)] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(scanned, f"doc_id long, spans {SPANS}")


def span_summary(found: DataFrame) -> DataFrame:
    """Counts per pattern kind, all spans as text, and a digest of those of the fixed patterns, per row."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERN_KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "named")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
