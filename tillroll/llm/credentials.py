"""Secret scanning: single secrets by pattern, and weak parts linked into whole credentials.

Strong findings stand alone: assignments to secret-sounding names, access keys, long hex
strings.  A credential can also be spread over parts that mean little alone: who (a login
or access key), the secret itself, and where it is used (an endpoint).  Weak parts are
joined as intervals, a part with ``REACH`` characters around it, and a weak part is
reported only if parts of both other sorts reach into its interval.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strong kinds in the order in which findings at one place are listed, then the weak ones.
STRONG = ("assign", "access", "hex")
WEAK = ("login", "value", "endpoint")
REACH = 200
LEAST_VALUE = 8

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LOGIN = re.compile(r"""(?:user|username|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]{3,})""", re.IGNORECASE | re.ASCII)
_LOGIN_NAMES = ("user", "login", "clientid", "client_id", "account")
_VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+]{1,11}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}""")

_TYPE = "array<struct<kind:string,start:int,end:int>>"


def _linked(parts: dict[str, list[tuple[int, int]]]) -> Iterator[tuple[str, int, int]]:
    """Weak parts with both complements in reach; ``parts`` holds sorted spans by sort."""
    starts = {kind: [start for start, _ in spans] for kind, spans in parts.items()}
    ends = {kind: list(accumulate((end for _, end in spans), max)) for kind, spans in parts.items()}

    def near(kind: str, start: int, end: int) -> bool:
        before = bisect_right(starts[kind], end + REACH)
        return before > 0 and ends[kind][before - 1] >= start - REACH

    for kind, spans in parts.items():
        others = [k for k in parts if k != kind]
        yield from ((kind, *span) for span in spans if all(near(k, *span) for k in others))


def findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all findings by start; positions count characters, the end is exclusive."""
    low = text.lower()
    found = []
    if any(name in low for name in _ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]

    strong = {(start, end) for _, start, end in found}
    logins = [m.span() for m in _LOGIN.finditer(text)] if any(name in low for name in _LOGIN_NAMES) else []
    logins += [(start, end) for kind, start, end in found if kind == "access"]
    endpoints = [m.span() for m in _ENDPOINT.finditer(text)] if logins else []
    if endpoints:
        values = [m.span() for m in _VALUE.finditer(text)] + [(s, e) for kind, s, e in found if kind != "access"]
        parts = {"login": sorted(set(logins)), "value": sorted(set(values)), "endpoint": endpoints}
        covered = sorted(strong)
        for kind, start, end in _linked(parts):
            at = bisect_left(covered, (end, 0)) - 1
            if kind == "endpoint" or at < 0 or covered[at][1] <= start:
                found.append((kind, start, end))
    order = (*STRONG, *WEAK)
    return sorted(found, key=lambda f: (f[1], order.index(f[0]), f[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, findings) for every document, from its whole text; null texts count as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = [
                [{"kind": k, "start": s, "end": e} for k, s, e in findings(text or "")] for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["doc_id", "findings"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, findings {_TYPE}")


def summarise(found: DataFrame) -> DataFrame:
    """Counts of the strong kinds, a digest of the strong findings, and all findings as text."""

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    strong = F.filter("findings", lambda f: f["kind"].isin(*STRONG))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def _count(kind: str):
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
