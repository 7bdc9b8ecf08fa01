"""Repair of damaged conversations by weighted interval parsing.

A conversation is in order if it is empty, or has an optional system turn and
then user and assistant turns in pairs. The cheapest edits that bring it there
are found with a grammar. Its nonterminals are pairs of states (what the last
turn was before a span, and after it), its rules join two neighbouring spans
that agree on the state between them, and its terminals are the edits of one
turn. Turns may be inserted anywhere: the cheapest insertions between any two
states are worked out first and belong to every span.

A cell holds, for every pair of states, the least cost of a span and the edits
that reach it, of equally cheap ones the first in ASCII order. Cells are joined
from short spans to long ones. Wherever a span is split, the state at the split
is one of the few that the rules go through, so one split of each span gives its
cell, and the work grows with the length of a conversation.

Edits and costs: K keep (0), R give the turn another role, user or assistant
(1), D delete (2), I insert an empty turn (5). Blank turns and repeated ones
must go. A truncated turn that stays costs 5 more.

Only a code of one letter for each turn is gathered for a conversation; its
texts stay in blocks of neighbouring turn numbers. Turns are taken by number,
those without one first, and turns of the same number in the order of a hash.
Null roles and texts are empty, so such turns are blank or have no known role.
Null conversation ids form a conversation of their own.
"""

from __future__ import annotations

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taximeter.llm.tables import stored

TURNS_PER_BLOCK = 512
ROLES = "sua"  # initials of the known roles; any other is written as -
FAULTS = ["", "truncated", "duplicate", "blank"]
# One letter for each role and fault, role by role.
CODES = "ABCDEFGHIJKLMNOP"
TRUNCATED, DELETE, REROLE, INSERT = 5, 2, 1, 5
NAMES = {"u": "user", "a": "assistant"}

# From each state (start, after system, after user, after assistant), the state that a role leads to.
STEPS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
STATES = range(len(STEPS))
COMPLETE = (0, 3)

Cell = list[list[tuple[int, str] | None]]


def joined(one: Cell, two: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = [[None] * len(STEPS) for _ in STATES]
    for p in STATES:
        for r in STATES:
            if (left := one[p][r]) is None:
                continue
            for q in STATES:
                if (right := two[r][q]) is None:
                    continue
                both = (left[0] + right[0], left[1] + right[1])
                if out[p][q] is None or both < out[p][q]:
                    out[p][q] = both
    return out


@cache
def insertions() -> Cell:
    """The cell of a span without turns."""
    cell: Cell = [[(0, "") if p == q else None for q in STATES] for p in STATES]
    for p, steps in enumerate(STEPS):
        for role, q in steps.items():
            if role in NAMES:
                cell[p][q] = (INSERT, "I")
    for _ in STATES:
        cell = joined(cell, cell)
    return cell


@cache
def turn_cell(code: str) -> Cell:
    """The cell of one turn, with insertions before and after it."""
    role, fault = divmod(CODES.index(code), len(FAULTS))
    own = (ROLES + "-")[role]
    cell: Cell = [[(DELETE, "D") if p == q else None for q in STATES] for p in STATES]
    if FAULTS[fault] in ("", "truncated"):
        more = TRUNCATED if FAULTS[fault] else 0
        for p, steps in enumerate(STEPS):
            for role, q in steps.items():
                if role == own:
                    cell[p][q] = (more, "K")
                elif role in NAMES and cell[p][q] is None:
                    cell[p][q] = (more + REROLE, "R")
    return joined(joined(insertions(), cell), insertions())


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of a conversation's repair, and its edits in order."""
    cells = [turn_cell(code) for code in codes] or [insertions()]
    while len(cells) > 1:
        pairs = [joined(one, two) for one, two in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[2 * len(pairs) :]
    return min(cells[0][0][q] for q in COMPLETE if cells[0][0][q])


def repaired_roles(codes: str, edits: str) -> list[tuple[int | None, str | None]]:
    """For each turn of the repaired conversation, the place of its source, if any, and its role, if new."""
    out, state, place = [], 0, 0
    for edit in edits:
        if edit == "D":
            place += 1
            continue
        own = (ROLES + "-")[CODES.index(codes[place]) // len(FAULTS)] if edit == "K" else None
        role = own or next(r for r in STEPS[state] if r in NAMES)
        state = STEPS[state][role]
        out.append((None if edit == "I" else place, None if own else NAMES[role]))
        place += edit != "I"
    return out


TURN = T.StructType([T.StructField("source", T.LongType()), T.StructField("role", T.StringType())])
PLAN = T.StructType(
    [T.StructField("illegal", T.LongType()), T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("turns", T.ArrayType(TURN))]
)


@F.arrow_udf(PLAN)
def plan_repair(conversations: pa.Array) -> pa.Array:
    """The repair of each conversation, given the codes of its turns."""
    rows = []
    for value in conversations:
        codes = value.as_py()
        roles = "".join((ROLES + "-")[CODES.index(c) // len(FAULTS)] for c in codes)
        illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        cost, audit = cheapest_edits(codes)
        turns = [{"source": source, "role": role} for source, role in repaired_roles(codes, audit)]
        rows.append({"illegal": illegal, "cost": cost, "audit": audit, "turns": turns})
    fields = [("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(pa.struct([("source", pa.int64()), ("role", pa.string())])))]
    return pa.array(rows, pa.struct(fields))


def turn_codes(turns: DataFrame) -> DataFrame:
    """The turns with a code for role and fault, their block, and their ``row`` in it.

    A turn's fault is the first that holds: it is ``blank``, a ``duplicate`` of
    an earlier turn of the conversation, or ``truncated``: without a full stop,
    question mark or exclamation mark at its end.
    """
    key = F.coalesce(F.concat(F.lit("id "), F.col("conv_id").cast("string")), F.lit(""))
    said = turns.select("conv_id", key.alias("conv"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    said = said.withColumn("block", F.floor(F.col("turn") / TURNS_PER_BLOCK))
    said = said.withColumn("said", F.md5(F.encode(F.concat_ws(":", F.length("role"), "role", "text"), "UTF-8")))
    # Repeated rows are told apart by their number; of the rest, the lowest turn number comes first.
    place = F.struct("turn", F.row_number().over(Window.partitionBy("conv", "turn", "said").orderBy("said")).alias("copy"))
    placed = stored(said.withColumn("place", place), "turns")
    firsts = placed.groupBy("conv", "said").agg(F.min("place").alias("first"))
    known = placed.join(firsts.select(F.col("conv").alias("c"), F.col("said").alias("s"), "first"), F.expr("conv = c and said = s"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    fault = F.when(blank, 3).when(~F.col("place").eqNullSafe(F.col("first")), 2).when(~whole, 1).otherwise(0)
    known_role = F.position(F.left("role", F.lit(1)), F.lit(ROLES))  # from 1; 0 if it is another
    role = F.when((F.col("role") == "") | (known_role == 0), len(ROLES)).otherwise(known_role - 1)
    row = F.row_number().over(Window.partitionBy("conv", "block").orderBy("place.turn", "said", "place.copy"))
    coded = known.withColumn("code", F.substring(F.lit(CODES), role * len(FAULTS) + fault + 1, F.lit(1)))
    return coded.select("conv_id", "conv", "block", row.alias("row"), "turn", "role", "text", "code", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repair of every conversation, and the turns of the repaired conversations.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. The first result has one
    row for each conversation: ``conv_id``, ``gaps`` (turn numbers missing
    between the first and the last), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns and of ``illegal`` neighbours, ``cost`` and ``audit``
    (the edits). The second has ``conv_id``, ``place`` (from 0), ``role`` and
    ``text``; a conversation that lost all its turns has no rows there.
    """
    coded = stored(turn_codes(turns), "coded-turns")
    count = lambda name: F.count_if(F.col("fault") == FAULTS.index(name)).alias(name)
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", "code"))), lambda x: x["code"]), "")
    faults = [count(name) for name in FAULTS[1:]]
    # Turns with the same number are in the same block, so the blocks' numbers of different ones add up.
    blocks = coded.groupBy("conv", "block").agg(
        F.first("conv_id").alias("conv_id"), letters.alias("codes"), F.count_distinct("turn").alias("numbers"), F.min("turn").alias("low"), F.max("turn").alias("high"), *faults
    )
    blocks = stored(blocks, "turn-blocks")
    in_order = F.sort_array(F.collect_list(F.struct("block", "codes")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0))
    conversations = blocks.groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"), gaps.cast("long").alias("gaps"), *[F.sum(name).alias(name) for name in FAULTS[:0:-1]],
        F.array_join(F.transform(in_order, lambda x: x["codes"]), "").alias("codes"),
    )
    plans = stored(conversations.withColumn("plan", plan_repair("codes")), "repairs")

    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("conv", "block", F.coalesce(F.sum(F.length("codes")).over(before), F.lit(0)).alias("start"))
    starts = starts.select(F.col("conv").alias("c"), F.col("block").alias("b"), "start")
    sources = coded.join(starts, F.expr("conv = c and block <=> b")).select("conv", (F.col("start") + F.col("row") - 1).alias("source"), F.col("role").alias("old_role"), "text")
    wanted = plans.select("conv", "conv_id", F.posexplode("plan.turns").alias("place", "now"))
    wanted = wanted.select("conv", "conv_id", "place", F.col("now.source").alias("source"), F.col("now.role").alias("role"))
    kept = wanted.where("source is not null").join(sources, ["conv", "source"]).select("conv_id", "place", F.coalesce("role", "old_role").alias("role"), "text")
    inserted = wanted.where("source is null").select("conv_id", "place", "role", F.lit("").alias("text"))
    report = plans.select("conv_id", "gaps", *FAULTS[:0:-1], "plan.illegal", "plan.cost", "plan.audit")
    return report, kept.unionByName(inserted)
