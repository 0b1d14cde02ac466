"""Secrets in texts: fixed key formats, and literals assigned to sensitive names.

Besides three fixed patterns, source and configuration syntax is read as a list
of (name, value) pairs. A value that is another name stands for the literal that
name was given earlier in the text, so ``key = "..."`` followed by
``password = key`` marks the first literal. Each literal is scored by how
sensitive its name is and by how much it looks like key material.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoframe.llm.bytetext import Block, blocks, map_batches

#: Kinds of spans, in the order used for spans that start together.
KINDS = ("assign", "access", "hex", "literal")
MIN_ASSIGNED = 6
MIN_ACCESS = 20
MIN_HEX = 24

# Matched against text with A-Z lowered, which keeps all positions.
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{%d,}" % (MIN_ACCESS - 4))
_HEX = np.isin(np.arange(256), np.frombuffer(b"0123456789abcdef", np.uint8))
_SEPARATOR = np.isin(np.arange(256), np.frombuffer(b":=", np.uint8))

#: A type between a name and its value, as in ``name: str | None =``, ``name: &'static str =`` or ``name string =``.
_TYPE = (
    rb"""(?::[ \t]*+[&*]*+(?:'\w++[ \t]++)?[A-Za-z_][^\s"'`=:;,(){}|]*+(?:[ \t]*+[|,][ \t]*+[^\s"'`=:;,(){}|]++)*+|[ \t]++string)"""
    rb"""(?:[ \t]++=(?![=>])|=(?=[ \t]*+["']))[ \t]*+"""
)
#: name, which may be a quoted key in brackets, separator, then a quoted literal or a bare value.
_PAIR = re.compile(
    rb"""(?<![A-Za-z0-9_.-])[0-9.-]*+([A-Za-z_][A-Za-z0-9_.-]*+)(?:["'](?:[ \t]*+\])?+)?(?:""" + _TYPE + rb"""|[ \t]*+(?::=|=>|[:=])(?!=)[ \t]*+)"""
    rb"""(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"'`,;(){}\[\]<>]++))"""
)
#: How sensitive a part of a name is, from 0 to 1.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 0.9, "privatekey": 0.9, "auth": 0.6, "key": 0.5, "salt": 0.5, "signature": 0.5, "cert": 0.4,
}
MIN_SCORE = 0.5
_PLACEHOLDER = re.compile(rb"(?i)^(?:true|false|null|none|nil|undefined|change_?me|example|x+|\*+|\.+|<.*>|\$\{.*|%\(.*|\{\{.*)$")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

SCHEMA = (
    "doc_id long, spans array<struct<kind:string,start:long,end:long,value_start:long,score:double>>, redacted string"
)


def name_weight(name: str) -> float:
    """Sensitivity of a variable or key name, by its most sensitive part."""
    parts = [p.lower() for p in _NAME_PARTS.findall(name)]
    joined = [a + b for a, b in zip(parts, parts[1:], strict=False)]
    return max((NAME_WEIGHTS.get(p, 0.0) for p in parts + joined), default=0.0)


def literal_weight(value: bytes) -> float:
    """How much a literal looks like key material: its entropy in bits per byte, against 3.5."""
    if len(value) < MIN_ASSIGNED or b" " in value or _PLACEHOLDER.match(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    return min(1.0, entropy / 3.5)


def assigned_literals(text: bytes) -> list[tuple[int, int, float]]:
    """Start, end and score of the literals that reach a sensitive name."""
    constants: dict[bytes, tuple[int, int, bytes]] = {}
    scores: dict[tuple[int, int], float] = {}
    for match in _PAIR.finditer(text):
        group = next(g for g in (2, 3, 4) if match[g] is not None)
        value, name = match[group], match[1]
        source = constants.get(value) if group == 4 else None
        start, end, literal = source or (match.start(group), match.end(group), value)
        constants[name] = (start, end, literal)
        if weight := name_weight(name.decode()):
            score = weight * literal_weight(literal)
            if score >= MIN_SCORE:
                scores[start, end] = max(score, scores.get((start, end), 0.0))
    return [(start, end, score) for (start, end), score in sorted(scores.items())]


def _scan(block: Block) -> list[list[tuple[str, int, int, int, float]]]:
    """Spans of every text of a block, as byte positions within the block."""
    found: list[list] = [[] for _ in range(block.n_texts)]
    raw = block.data.tobytes()
    lowered = raw.lower()
    owner = lambda at: int(np.searchsorted(block.bounds, at, "right")) - 1
    separators = np.unique(np.searchsorted(block.bounds, np.flatnonzero(_SEPARATOR[block.data]), "right") - 1)
    for i in separators.tolist():
        low, high = int(block.bounds[i]), int(block.bounds[i + 1])
        for m in _ASSIGN.finditer(lowered, low, high):
            if m.end(2) - m.start(2) >= MIN_ASSIGNED:
                found[i].append(("assign", m.start(), m.end(), m.start(2), 1.0))
        for start, end, score in assigned_literals(raw[low:high]):
            found[i].append(("literal", low + start, low + end, low + start, score))
    at = raw.find(b"AKIA")
    while at >= 0:
        i = owner(at)
        m = _ACCESS.match(raw, at, int(block.bounds[i + 1]))
        if m:
            found[i].append(("access", m.start(), m.end(), m.start(), 1.0))
        at = raw.find(b"AKIA", m.end() if m else at + 1)
    starts, ends = block.spans(_HEX[block.data])
    for k in np.flatnonzero(ends - starts >= MIN_HEX):
        found[owner(starts[k])].append(("hex", int(starts[k]), int(ends[k]), int(starts[k]), 1.0))
    return found


def _redacted(text: bytes, spans: list[tuple[int, int]], mark: bytes) -> str:
    parts, done = [], 0
    for start, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return b"".join([*parts, text[done:]]).decode("utf-8", "replace")


def find_secrets(documents: DataFrame, mark: str | None = None) -> DataFrame:
    """Find secrets in every text; one row per input row.

    ``spans`` lists kind, start, end and start of the secret value in code
    points (end exclusive), ordered by start and kind. With ``mark``,
    ``redacted`` is the text with each secret value replaced by that string,
    and null where nothing was found. A null text has no spans.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, texts = [], []
        for block in blocks(batch.column("text")):
            found = _scan(block)
            points = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80))) if any(found) else None
            for i, items in enumerate(found):
                low = int(block.bounds[i])
                items.sort(key=lambda x: (x[1], KINDS.index(x[0])))
                spans.append([
                    {"kind": kind, "start": int(points[a] - points[low]), "end": int(points[b] - points[low]),
                     "value_start": int(points[v] - points[low]), "score": score}
                    for kind, a, b, v, score in items
                ])
                texts.append(_redacted(block.text(i), [(v - low, b - low) for _, _, b, v, _ in items], mark.encode()) if mark and items else None)
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64()), ("score", pa.float64())])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(spans, pa.list_(item)), pa.array(texts, pa.string())],
            names=["doc_id", "spans", "redacted"],
        )

    return map_batches(documents.select("doc_id", "text"), work, SCHEMA)


def redact_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """All rows and columns of ``documents``, with each secret value in ``text`` replaced by ``mark``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = []
        for block in blocks(batch.column("text")):
            for i, items in enumerate(_scan(block)):
                low = int(block.bounds[i])
                texts.append(_redacted(block.text(i), [(v - low, b - low) for _, _, b, v, _ in items], mark.encode()) if items else None)
        at = batch.schema.get_field_index("text")
        text = pa.compute.coalesce(pa.array(texts, batch.schema.field(at).type), batch.column("text"))
        return pa.RecordBatch.from_arrays([*batch.columns[:at], text, *batch.columns[at + 1 :]], names=batch.schema.names)

    return map_batches(documents, work, documents.schema)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
