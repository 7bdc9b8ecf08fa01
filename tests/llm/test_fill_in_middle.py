"""Fill-in-the-middle texts against a plain Python cut, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from taximeter.llm.fill_in_middle import SkipList, fill_in_middle, restored, token_widths
from taximeter.llm.tables import send_package

TOKEN = re.compile(r"(?s)[A-Za-z]+|[^A-Za-z]")
TEXTS = [None, "", " ", "word", "two words", "ŠÉ 漢字😀 don't\r\n", "a <S> b", "x" * 50_000, "so it goes, " * 5_000, "same", "same"]


def cut(key: str, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    a, b, whole, order = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    tokens = TOKEN.findall(text)
    low, high = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ["".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:])]
    if not text or "<S>" in text or whole % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if order % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_between_tokens_and_can_be_rebuilt(spark):
    send_package(spark)
    rows = [(key, text, "mine") for key in [None, *range(40)] for text in TEXTS]
    df = spark.createDataFrame(rows, "doc_id long, text string, form string")  # form is also a result's name
    made = fill_in_middle(df)
    got = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = [(key, *cut("" if key is None else str(key), text or ""), text or "") for key, text, _ in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(df.limit(0)).count() == 0


def test_the_skip_list_adds_up_the_code_points_before_any_token():
    for size in (0, 1, 15, 16, 17, 256, 257, 5000):
        widths = np.array([random.Random(size).randint(1, 9) for _ in range(size)], dtype=np.int64)
        lanes = SkipList(widths)
        assert [lanes.find(rank) for rank in range(size + 1)] == [0, *np.cumsum(widths)]
    assert list(token_widths("ab, c")) == [2, 1, 1, 1]
