"""Secret scan that links the parts of multipart credentials.

Three kinds of secrets stand on their own: a value assigned to a name such as
``password``, an access key id, and a long run of hex digits. Others mean
nothing alone: a bare 40-character key, a user name and a service address turn
up in ordinary text. These weak candidates are reported only when a
complementary part lies in the same scope (a stretch of text without a blank
line), however far apart the two are, but not where they overlap, as a user name
in a link does: a bare key beside an access key id, a user name beside
an assigned value or an address, an address beside a user name or an assigned
value. The interval join runs over sorted starts within each text, so its cost
grows with the number of candidates and not with their pairs.

Null and empty texts have no secrets. Texts are searched whole, and positions
are code points with an exclusive end.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "[secret]"

# Kind, pattern, the group that must be long enough, and its least length.
ALONE = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
NAMES = re.compile("passw|secret|token|api", re.A | re.I)
WEAK = [
    ("key", re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"), ("access",)),
    ("login", re.compile(r"\b(?:user(?:name)?|login)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]+", re.A | re.I), ("assign", "address")),
    ("address", re.compile(r"\b[a-z][a-z0-9+]{1,12}://[^\s\"'<>]+", re.A), ("assign", "login")),
]
KINDS = [kind for kind, *_ in (*ALONE, *WEAK)]
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])


def scopes(text: str) -> list[int]:
    """Where the scopes of a text end: its blank lines."""
    return [m.start() for m in re.finditer(r"\n\s*\n", text)]


def apart(starts: tuple[int, ...], ends: tuple[int, ...], low: int, high: int) -> bool:
    """Whether one of some spans, which are in order and do not overlap, lies between two places."""
    first = bisect_left(starts, low)
    return first < len(starts) and ends[first] <= high


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text by start, then kind."""
    found: dict[str, list[tuple[int, int]]] = {}
    for kind, pattern, group, least in ALONE:
        if kind == "assign" and not NAMES.search(text):
            continue
        found[kind] = [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    strong = [(kind, *span) for kind, spans in found.items() for span in spans]
    weak = {kind: [m.span() for m in pattern.finditer(text)] for kind, pattern, _ in WEAK} if strong or "://" in text else {}
    if any(weak.values()):
        ends = scopes(text)
        parts = {kind: tuple(zip(*spans)) for kind, spans in {**found, **weak}.items() if spans}
        for kind, _, partners in WEAK:
            for start, end in weak[kind]:
                scope = bisect_left(ends, start)
                low = ends[scope - 1] if scope else 0
                high = ends[scope] if scope < len(ends) else len(text)
                if any(apart(*parts[p], low, start) or apart(*parts[p], end, high) for p in partners if p in parts):
                    strong.append((kind, start, end))
    return sorted(strong, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(T.ArrayType(SPAN))
def find_secrets(texts: pd.Series) -> pd.Series:
    """The secrets of each text as structs of ``kind``, ``start`` and ``end``."""
    return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(t or "")] for t in texts])


def redact(text: str) -> str:
    """The text with each stretch of secrets replaced by a mark."""
    out, at = [], 0
    for _, start, end in secrets_in(text):
        if start >= at:
            out += [text[at:start], MARK]
        at = max(at, end)
    return "".join([*out, text[at:]])


@F.pandas_udf(T.StringType())
def without_secrets(texts: pd.Series) -> pd.Series:
    """Each text with its secrets replaced; null stays null."""
    return pd.Series([None if t is None else redact(t) for t in texts], dtype=object)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
