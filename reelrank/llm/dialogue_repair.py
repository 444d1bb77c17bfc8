"""Repair damaged dialogues with the cheapest edits.

A dialogue may open with a system turn and must then alternate between user and
assistant, ending with the assistant. Turns are kept, given another role, deleted
or inserted. What a turn does to the cost of each state of that rule is a small
min-plus matrix, so a run of turns of the same role and fault is passed in a few
steps, by binary powers of its matrix. Only then are the choices written out,
run by run.

Spark numbers all turns in one sorted order and finds repeated ones; what is
gathered for a conversation is one letter per turn. Texts stay in their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm.rows import append_columns
from reelrank.sources.tables import materialise

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 60
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
# The state after a turn of some role, where the rule allows it.
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role of a new or relabelled turn in each state.
FILL = "uuau"
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"
# Each turn's letter says its role (s, u, a or another) and its first fault.
ROLES = "sua-"
FAULTS = ["", "truncated", "blank", "duplicate"]
# Turns whose letters are gathered first, before those of whole conversations.
PIECE = 4096
DIGESTS_PER_BATCH = 10_000


def symbol(role: Column, fault: Column) -> Column:
    """The letter of a turn: ``A`` onwards, by role and then by fault."""
    number = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.left(role, F.lit(1))), F.lit(0)), F.lit(4))
    number = F.when(role == "", 4).otherwise(number)
    return F.char(F.lit(65 - len(FAULTS)) + number * len(FAULTS) + fault)


def meaning(letter: str) -> tuple[str, str]:
    role, fault = divmod(ord(letter) - 65, len(FAULTS))
    return ROLES[role], FAULTS[fault]


def choices(letter: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in a state: letter, cost and next state."""
    role, fault = meaning(letter)
    edits = [("D", DELETE, state)]
    if fault in ("", "truncated"):
        extra = TRUNCATED if fault else 0
        if (state, role) in AFTER:
            edits.append(("K", extra, AFTER[state, role]))
        edits.append(("R", RELABEL + extra, AFTER[state, FILL[state]]))
    return edits


def product(left, right):
    """Min-plus product of two matrices."""
    return tuple(tuple(min(left[i][k] + right[k][j] for k in STATES) for j in STATES) for i in STATES)


def before(matrix, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state before some turns, from that after them."""
    return tuple(min(matrix[i][j] + costs[j] for j in STATES) for i in STATES)


class Repairs:
    """Finds the cheapest edits of dialogues, and remembers the matrices it has used."""

    def __init__(self):
        step = [[0 if i == j else INSERT if AFTER[i, FILL[i]] == j else NEVER for j in STATES] for i in STATES]
        # The cost of getting from one state to another by inserted turns alone.
        self.insertions = product(product(step, step), step)
        self.powers = {}

    def power(self, letter: str, exponent: int):
        """The matrix of 2^exponent turns with this letter, insertions before them included."""
        known = self.powers.get((letter, exponent))
        if known is None:
            if exponent:
                half = self.power(letter, exponent - 1)
                known = product(half, half)
            else:
                known = product(self.insertions, [
                    [min([cost for _, cost, after in choices(letter, i) if after == j], default=NEVER)
                     for j in STATES] for i in STATES])
            self.powers[letter, exponent] = known
        return known

    def cheapest(self, letters: str) -> tuple[int, list[tuple[str, str]]]:
        """The lowest cost, and each edit with the role it sets ('' if none).

        Of equally cheap ways, the one whose letters come first in the alphabet.
        """
        costs = tuple(min(self.insertions[i][j] for j in COMPLETE) for i in STATES)
        runs = [(letter, len(list(run))) for letter, run in groupby(letters)]
        after_run = []
        for letter, length in reversed(runs):
            after_run.append(costs)
            for bit in range(length.bit_length()):
                if length >> bit & 1:
                    costs = before(self.power(letter, bit), costs)
        state, edits = 0, []
        for letter, length in runs:
            left = [after_run.pop()]
            for _ in range(length):
                left.append(before(self.power(letter, 0), left[-1]))
            while len(left) > 1:
                here, after = left.pop(), left[-1]
                edit = "I"
                while edit == "I":
                    ways = [(e, cost + after[to], to) for e, cost, to in choices(letter, state)]
                    fill = AFTER[state, FILL[state]]
                    ways.append(("I", INSERT + here[fill], fill))
                    edit, state, role = min((e, to, FILL[state]) for e, cost, to in ways if cost == here[state])
                    edits.append((edit, role if edit in "IR" else ""))
        while state not in COMPLETE:
            edits.append(("I", FILL[state]))
            state = AFTER[state, FILL[state]]
        return costs[0], edits


def number_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns, written in order, with a growing number ``at``.

    By conversation and turn, those without a turn number first; ties by role and text.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return materialise(rows.orderBy("conversation", F.asc_nulls_first("turn"), "role", "text")
                       .withColumn("at", F.monotonically_increasing_id()), "dialogue-turns")


def turn_letters(numbered: DataFrame) -> DataFrame:
    """Each turn's letter: ``conversation, turn, at, letter``. The first fault that applies counts."""
    end = F.rtrim("text", F.lit(SPACE))
    said = F.concat_ws(":", F.coalesce(F.col("conversation").cast("string"), F.lit("-")),
                       F.length("role").cast("string"), "role", "text")
    rows = numbered.select("conversation", "turn", "role", "at", F.unhex(F.md5(said)).alias("said"),
                           (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(*".!?")).alias("truncated"))
    repeated = materialise(rows.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n"))
                           .filter("n > 1").drop("n"), "repeated-turns")
    fault = F.when(F.col("blank"), 2).when(F.col("at") > F.col("first"), 3).when(F.col("truncated"), 1).otherwise(0)
    return rows.join(repeated, "said", "left").select(
        "conversation", "turn", "at", symbol(F.col("role"), fault).alias("letter"))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """One row per conversation: its faults, cost and audit, and the edit of every turn."""
    pieces = turn_letters(numbered) \
        .groupBy("conversation", F.floor(F.col("at") / PIECE).alias("piece")) \
        .agg(F.sort_array(F.collect_list(F.struct("at", "letter"))).alias("rows"), F.min("turn").alias("low"),
             F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")) \
        .groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
            F.col("rows")[0]["at"].alias("at"), F.array_join("rows.letter", "").alias("letters"),
            "low", "high", "turns"))).alias("pieces"))
    fields = T.StructType.fromDDL(
        "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, edits array<struct<at: bigint, edit: string, role: string>>").fields

    def plan(pieces: list[dict], repairs: Repairs) -> tuple:
        letters = "".join(p["letters"] for p in pieces)
        faults = [meaning(letter)[1] for letter in letters]
        initials = "".join(meaning(letter)[0] for letter in letters)
        dated = [p for p in pieces if p["turns"]]
        gaps = dated[-1]["high"] - dated[0]["low"] + 1 - sum(p["turns"] for p in dated) \
            + sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:])) if dated else 0
        cost, edits = repairs.cheapest(letters)
        numbers = (p["at"] + i for p in pieces for i in range(len(p["letters"])))
        at = -1
        placed = []
        for edit, role in edits:
            # Inserted turns get numbers that no turn has.
            at = -1 - abs(at) if edit == "I" else next(numbers)
            placed.append({"at": at, "edit": edit, "role": role})
        return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
                sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost,
                "".join(edit for edit, _ in edits), placed)

    def compute(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct(
            [("at", pa.int64()), ("edit", pa.string()), ("role", pa.string())]))]
        repairs = Repairs()
        for batch in batches:
            plans = [plan(p, repairs) for p in batch.to_pylist()]
            yield [pa.array([p[i] for p in plans], kind) for i, kind in enumerate(kinds)]

    return append_columns(pieces, "pieces", fields, compute).drop("pieces")


def repair_dialogues(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The report and the repaired turns of every conversation.

    The report has one row each: ``gaps`` in the turn numbers; turns that are
    ``blank``, ``duplicate`` (same role and text as an earlier one) or
    ``truncated`` (no end of a sentence); ``illegal`` neighbours; the lowest
    ``cost`` and its ``audit``: the edits in order (Keep, Relabel, Delete, Insert).
    Repaired turns have ``position``, ``edit``, ``role`` and ``text``; inserted
    ones have no text yet. A null text is empty, a null role unknown; turns
    without a number come first and those without a conversation form one.
    Other columns are left out, and empty tables give empty results.
    """
    numbered = number_turns(turns, conversation, turn, role, text)
    planned = materialise(plan_repairs(numbered), "dialogue-repairs")
    names = {"u": "user", "a": "assistant"}
    edits = planned.select("conversation", F.posexplode("edits").alias("position", "e")) \
        .select("conversation", "position", F.col("e.at").alias("at"), F.col("e.edit").alias("edit"),
                F.when(F.col("e.role") == "u", names["u"]).when(F.col("e.role") == "a", names["a"]).alias("new_role")) \
        .filter("edit != 'D'")
    repaired = edits.join(numbered.select("at", "role", "text"), "at", "left").select(
        F.col("conversation").alias(conversation), F.col("position").cast("long").alias("position"), "edit",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return planned.drop("edits").withColumnRenamed("conversation", conversation), repaired


def text_digests(repaired: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired dialogue's lines ``role:text``, joined by line breaks.

    Lines are hashed as they pass, so a long dialogue is never held whole.
    """
    kind = repaired.schema[conversation].dataType
    schema = T.StructType([T.StructField(conversation, kind), T.StructField("repaired_sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((row["of"], row["line"]) for batch in batches for row in batch.to_pylist())

        def digests() -> Iterator[dict]:
            for of, group in groupby(lines, key=lambda line: line[0]):
                digest = hashlib.sha256()
                for i, (_, line) in enumerate(group):
                    digest.update((b"\n" if i else b"") + line.encode())
                yield {conversation: of, "repaired_sha256": digest.hexdigest()}

        found = digests()
        while rows := list(islice(found, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return repaired.select(F.col(f"`{conversation}`").alias("of"), "position",
                           F.concat("role", F.lit(":"), "text").alias("line")) \
        .repartition("of").sortWithinPartitions("of", "position").select("of", "line") \
        .mapInArrow(run, schema)
