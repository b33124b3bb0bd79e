"""Secrets in texts: plain patterns, and weak parts that only count together.

An access identifier, a secret value or an endpoint alone is often harmless. Such weak candidates
are joined by their positions: each is reported only if a complementary part lies in the same scope.
A scope is a block of settings, in which single blank lines and comments may stand between the
parts, or else a stretch of a paragraph. Assignments, well-known access keys and long hexadecimal
strings are always reported.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puckline.llm.fingerprints import row_slices

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")
# Weak parts: worth reporting only beside each other.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,32}(?![A-Za-z0-9])")
SECRET_VALUE = re.compile(
    r"(?<![A-Za-z0-9+/])(?=[^0-9]{0,39}[0-9])(?=[^A-Z]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
ENDPOINT = re.compile(r"https?://[A-Za-z0-9.-]+[A-Za-z0-9](?::[0-9]+)?(?:/[A-Za-z0-9._~/-]*)?")
BLANK_LINES = re.compile(r"\n(?:[\x20\t\r]*\n)+")
# A line of a settings file: a name with a value, a section's name or a comment.
SETTING = re.compile(r"""[\x20\t]*(?:[#;\[]|//|(?:export\x20+)?["']?[A-Za-z_][A-Za-z0-9_.-]{0,80}["']?\x20*[:=])""")

KINDS = ("assign", "access", "hex", "identifier", "value", "endpoint")
STRONG = KINDS[:3]
# Which parts must be near for a weak part to count.
COMPLEMENTS = {"identifier": ("value", "assign"), "value": ("identifier", "access"),
               "endpoint": ("value", "identifier", "access")}
SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_spans(text: str, reach: int = 200) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of one text in code points, by start, then kind."""
    found = {
        "assign": [m.span() for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 8],
        "access": [m.span() for m in ACCESS_KEY.finditer(text)] if "AKIA" in text else [],
        "hex": [m.span() for m in HEX_STRING.finditer(text)],
        "identifier": [m.span() for m in IDENTIFIER.finditer(text)
                       if not m[0].startswith("AKIA")],
        "value": [m.span() for m in SECRET_VALUE.finditer(text)],
        "endpoint": [m.span() for m in ENDPOINT.finditer(text)] if "://" in text else []}
    if any(found[kind] for kind in COMPLEMENTS):
        found |= link_parts(text, found, reach)
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(((kind, *span) for kind, spans in found.items() for span in spans),
                  key=lambda s: (s[1], order[s[0]]))


def scopes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each scope after the first starts, and for every scope whether it is of settings.

    Blank lines end a scope, but for a single one between two lines of settings.
    """
    starts, settings = [], [SETTING.match(text) is not None]
    for gap in BLANK_LINES.finditer(text):
        before = SETTING.match(text, text.rfind("\n", 0, gap.start()) + 1) is not None
        after = SETTING.match(text, gap.end()) is not None
        if not (before and after and gap[0].count("\n") == 2):
            starts.append(gap.start())
            settings.append(after)
    return np.array(starts, np.int64), np.array(settings, bool)


def link_parts(text: str, found: dict, reach: int) -> dict:
    """Keep the weak spans that have a complementary span in their scope.

    In a block of settings the whole block counts; elsewhere, ``reach`` characters to either side.
    """
    breaks, settings = scopes(text)
    ranges = {kind: np.array(spans, np.int64).reshape(-1, 2) for kind, spans in found.items()}
    linked = {}
    for kind, others in COMPLEMENTS.items():
        own = ranges[kind]
        scope = np.searchsorted(breaks, own[:, 0])
        near = np.where(settings[scope], len(text), reach)
        # The scope and the reach bound the interval that a complement must touch.
        low = np.maximum(own[:, 0] - near, np.r_[0, breaks][scope])
        high = np.minimum(own[:, 1] + near, np.r_[breaks, len(text)][scope])
        met = np.zeros(len(own), bool)
        for other in others:
            start, end = ranges[other][:, 0], ranges[other][:, 1]
            met |= np.searchsorted(start, high) > np.searchsorted(end, low, "right")
        linked[kind] = [span for span, keep in zip(found[kind], met) if keep]
    return linked


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; a NULL or empty text has none."""

    def scan(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
        for rows in (part for whole in batches for part in row_slices(whole, 1)):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(text or "", reach)]
                     for text in rows.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(spans, kind)],
                                             ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scan, f"doc_id long, spans {SPANS}"))


def redact(text: str | None, mark: str = "[secret]", reach: int = 200) -> str | None:
    """The text with every found span replaced by a mark; overlapping spans become one."""
    if not text:
        return text
    out, at, reached = [], 0, 0
    for _, start, end in find_spans(text, reach):
        if start >= reached:
            out += [text[at:start], mark]
        reached = at = max(reached, end)
    return "".join([*out, text[at:]]) if out else text


def redact_credentials(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets in ``text`` replaced by a mark.

    NULL and empty texts stay as they are.
    """
    place, width = docs.columns.index("text"), docs.schema

    def clean(batches):
        for rows in (part for whole in batches for part in row_slices(whole, place)):
            texts = pa.array(map(redact, rows.column(place).to_pylist()), rows.column(place).type)
            yield rows.set_column(place, rows.schema.field(place), texts)

    return docs.mapInArrow(clean, width)
