"""Fill-in-the-middle training texts, cut between tokens.

A text is cut at two tokens into a prefix, a middle and a suffix, and the parts
are put in an order in which a model reads both sides before it writes the
middle. A token is a run of the letters A to Z, in either case, or any other
single code point, so no word is cut.

The cuts are drawn as ranks of tokens but are needed as places in the text. An
indexable skip list leads from one to the other: its lowest lane has a link for
each token, and each higher lane a link for ``FANOUT`` links of the one below.
Every link carries how many tokens and how many code points it passes. A search
runs along the highest lane as long as the rank allows, then steps down, and
adds up the code points it passes.

Whether and where a text is cut depends on a hash of its id alone, so a rerun
gives the same texts. A text stays plain if it is empty, if it contains a mark,
or if the hash says so. A null text is empty; a null id counts as an empty id;
rows with the same id are cut at the same draws.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
CUTS = T.StructType([T.StructField(name, T.LongType()) for name in ("units", "low", "high")])


def token_widths(text: str) -> np.ndarray:
    """The number of code points in each token of a text."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    letter = (points | 32) - np.uint32(ord("a")) < 26  # lower numbers wrap round to very large ones
    starts = ~letter
    starts[1:] |= ~letter[:-1]
    starts[:1] = True
    return np.diff(np.flatnonzero(starts), append=len(points))


class SkipList:
    """Finds how many code points lie before the token of a given rank."""

    def __init__(self, widths: np.ndarray):
        self.lanes = [(np.ones(len(widths), dtype=np.int64), widths.astype(np.int64))]
        while len(self.lanes[-1][0]) > FANOUT:
            heads = np.arange(0, len(self.lanes[-1][0]), FANOUT)
            self.lanes.append(tuple(np.add.reduceat(carried, heads) for carried in self.lanes[-1]))

    def find(self, rank: int) -> int:
        link, passed = 0, 0
        for units, points in reversed(self.lanes):
            link *= FANOUT
            while link < len(units) and units[link] <= rank:
                rank -= int(units[link])
                passed += int(points[link])
                link += 1
        return passed


@F.arrow_udf(CUTS)
def find_cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Each text's number of tokens, and the code points before each of two tokens drawn by the two numbers."""
    rows = []
    for text, *draws in zip(texts, first, second):
        widths = token_widths(text.as_py() or "")
        lanes = SkipList(widths)
        low, high = sorted(draw.as_py() % (len(widths) + 1) for draw in draws)
        rows.append((len(widths), lanes.find(low), lanes.find(high)))
    columns = zip(*rows) if rows else [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], CUTS.fieldNames())


def draws(key: Column, seed: int, count: int) -> list[Column]:
    """Whole numbers from 0 to 2**32 - 1 that depend on the key and the seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(
    documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, plain: int = 10, suffix_first: int = 20
) -> DataFrame:
    """One row for each document: ``doc_id``, ``units`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``plain`` per cent of the texts are left as they are; of the others,
    ``suffix_first`` per cent begin with the suffix (form ``spm``) and the rest
    with the prefix (``psm``). The two lengths are null if the form is
    ``plain``. Other columns of the documents are left out.
    """
    low, high, whole, order = draws(F.col(key), seed, 4)
    said = documents.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), whole.alias("whole"), order.alias("order"), low.alias("a"), high.alias("b"))
    cut = said.withColumn("cut", find_cuts("text", "a", "b"))
    stays = (F.col("text") == "") | F.col("text").rlike(MARKS) | (F.col("whole") % 100 >= 100 - plain)
    form = F.when(stays, PLAIN).when(F.col("order") % 100 < suffix_first, SPM).otherwise(PSM)
    part = lambda start, length: F.substring(F.col("text"), start.cast("int") + 1, length.cast("int"))
    low, high = F.col("cut.low"), F.col("cut.high")
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), low))
    middle = F.concat(F.lit(MIDDLE), part(low, high - low))
    suffix = F.concat(F.lit(SUFFIX), part(high, F.length("text")))
    output = F.when(F.col("form") == PLAIN, F.col("text")).when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
    return cut.withColumn("form", form).select(
        "doc_id",
        F.col("cut.units").alias("units"),
        "form",
        F.when(F.col("form") != PLAIN, low).alias("prefix_chars"),
        F.when(F.col("form") != PLAIN, high - low).alias("middle_chars"),
        output.otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, MARKS, -1)
    joined = lambda *order: F.concat(*[parts[i] for i in order])
    return F.when(form == PLAIN, output).when(form == PSM, joined(1, 3, 2)).otherwise(joined(2, 3, 1))
