"""Exact duplicates against a plain grouping, on made-up texts; quotient filters without any loss."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from taximeter.llm import exact_duplicates as exact
from taximeter.llm.tables import send_package

SCHEMA = "doc_id long, text string, digest string, copies long"  # the last two are names used inside


def test_groups_equal_a_plain_grouping(spark):
    send_package(spark)
    texts = [None, "", "Same", "same", "SAME", "É", "é", "long " * 50_000, "LONG " * 50_000, " ", "once"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(100 + i, "hot text", "x", 1) for i in range(300)]
    rows += [(None, "same", "x", 1), (None, "alone", "x", 1), (2, "Same", "x", 1)]
    folded = lambda text: (text or "").encode().lower()
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[folded(text)].append(key)
    want = []
    for key, text, *_ in rows:
        group = groups[folded(text)]
        keep = max((k for k in group if k is not None), default=None)
        want.append((key, keep, len(group), keep == key, hashlib.sha256(folded(text)).hexdigest()))
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert sorted(map(repr, map(tuple, exact.exact_duplicates(df).collect()))) == sorted(map(repr, want))
    assert exact.exact_duplicates(df.limit(0)).count() == 0


def test_texts_with_one_fingerprint_are_told_apart_by_their_bytes(spark):
    rows = spark.createDataFrame([(1, "one"), (2, "two"), (3, "One")], "doc_id long, text string")
    every = rows.select(exact.fingerprint(exact.folded_sha256("text")).alias("fingerprint")).distinct()
    found = exact.equal_texts(rows, every, "doc_id", "text").collect()
    assert [(r["keep_id"], r["copies"]) for r in found] == [(3, 2)]


def test_filters_merge_without_loss():
    numbers = np.random.default_rng(5)
    for bits in (exact.FINGERPRINT_BITS, exact.FINGERPRINT_BITS - 3):
        parts = [numbers.integers(0, 1 << 60, size) for size in (1, 2, 700, 5000)]
        parts += [parts[2][:300], np.repeat(parts[3][:5], 400), np.array([0, (1 << 60) - 1])]
        by_region = defaultdict(list)
        for part in parts:
            for row in exact.filter_rows(part, bits):
                by_region[row["region"]].append(row)
        found = [exact.merged(filters, bits) for _, filters in sorted(by_region.items())]
        values, counts = np.unique(np.concatenate(parts), return_counts=True)
        assert np.array_equal(np.concatenate([v for v, _ in found]), values)
        assert np.array_equal(np.concatenate([c for _, c in found]), counts)
