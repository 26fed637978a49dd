"""Repairing the turn order of conversations with the cheapest edits.

A good conversation has an optional system turn, then user and assistant turns
in alternation, an assistant turn last. A turn without text or with the role and
text of an earlier one must go. Other turns are kept, given another role or
deleted, and empty turns can be inserted, at the lowest total cost.

What a conversation costs depends only on the role and fault of each turn, so
it is written as one symbol per turn. All distinct symbol strings of all
conversations are sorted from their ends. Strings with a common ending then stand
next to each other, and the best edits of an ending are worked out once for
each state of the turn grammar: the sorted strings form an acyclic automaton
that shares suffixes, of which a task holds only the path to the current string.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
TRUNCATED = 5  # more for a truncated turn that stays
BLANKS = r"[\x20\x09-\x0D]"

# Grammar states: at the start, after a system, a user and an assistant turn.
# Each has the roles that may follow, with the state after them.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
_NEVER = (1 << 60, "", 0)

Node = list[tuple[int, str, int]]  # for each state: cost to the end, first edit, state after it


def _with_inserts(node: Node) -> Node:
    """Allow an empty turn before the rest; two in a row may complete an ending."""
    for _ in range(2):
        for state, follows in enumerate(FOLLOWS):
            after = follows.get("u") or follows["a"]
            node[state] = min(node[state], (INSERT + node[after][0], "I", after))
    return node


def ending() -> Node:
    """The node of the empty string: nothing to do in a complete state."""
    return _with_inserts([(0, "", s) if s in COMPLETE else _NEVER for s in range(len(FOLLOWS))])


def before(symbol: str, rest: Node) -> Node:
    """The node of ``symbol`` followed by the string of ``rest``.

    Symbols are the roles ``s``, ``u``, ``a`` and ``x`` (any other), in upper case
    for a truncated turn, and ``-`` for a turn that must go. Of equally cheap edits
    the first in the alphabet is taken, which makes the whole list of edits the least.
    """
    node = []
    for state, follows in enumerate(FOLLOWS):
        options = [(DELETE + rest[state][0], "D", state)]
        if symbol != "-":
            stays, role = TRUNCATED * symbol.isupper(), symbol.lower()
            if role in follows:
                options.append((stays + KEEP + rest[follows[role]][0], "K", follows[role]))
            options += [(stays + REROLE + rest[s][0], "R", s) for r, s in follows.items() if r in NAMES and r != role]
        node.append(min(options))
    return _with_inserts(node)


def edits(path: list[Node]) -> tuple[int, str, list[dict]]:
    """Cost, edits and resulting turns of a string; ``path[d]`` is the node of its last ``d`` symbols.

    A resulting turn has the ``row`` it comes from (null if inserted) and its new
    ``role`` (null if unchanged).
    """
    state, left, audit, turns = 0, len(path) - 1, [], []
    while (edit := path[left][state][1]) != "":
        old, state = state, path[left][state][2]
        role = next((NAMES.get(r) for r, s in FOLLOWS[old].items() if s == state), None)
        if edit != "D":
            turns.append({"row": None if edit == "I" else len(path) - 1 - left, "role": None if edit == "K" else role})
        audit.append(edit)
        left -= edit != "I"
    return path[-1][0][0], "".join(audit), turns


def _cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, path = "", [ending()]
    for batch in batches:
        for low in range(0, len(batch), 1024):
            part = batch.slice(low, 1024)
            found = []
            for backwards in part["backwards"].to_pylist():
                shared = len(os.path.commonprefix([last, backwards]))
                del path[shared + 1 :]
                for symbol in backwards[shared:]:
                    path.append(before(symbol, path[-1]))
                last = backwards
                found.append(edits(path))
            cost, audit, turns = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part["backwards"], pa.array(cost, pa.int64()), pa.array(audit, pa.string()),
                 pa.array(turns, pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())])))],
                ["backwards", "cost", "audit", "turns"],
            )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``):

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault, the last
      meaning that the text doesn't end in ``.``, ``!`` or ``?``;
    * ``illegal``: neighbouring turns whose roles may not follow each other;
    * ``cost`` and ``audit``: the cheapest repair, one letter per edit (Keep,
      Rerole, Delete, Insert);
    * ``repaired``: the resulting turns as ``role, text``.

    Turns are taken by number, null first, and by role and a digest of the text
    where numbers repeat; of equal turns the first one stays. Null roles and texts
    count as empty, and a null ``conv_id`` as a conversation. Conversations that
    only the table ``conversations`` names have no turns: all is zero or empty. One
    row holds a conversation's text, as its turns are repaired together.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    turns = turns.select("conv_id", "turn", role.alias("role"), said.alias("said"), text.alias("text"))
    body = F.regexp_replace("text", BLANKS + r"+\z", "")
    facts = turns.select(
        "conv_id", "turn", "role", "said", (body == "").alias("blank"), (~body.rlike(r"[.!?]\z")).alias("cut"),
    ).repartition("conv_id")
    # Conversations are together from here on; the earlier turns need no further exchange.
    facts = facts.selectExpr(
        "*", "row_number() OVER (PARTITION BY conv_id, said ORDER BY turn) > 1 AS again",
        "substring(concat(role, ' '), 1, 1) AS initial",
    ).selectExpr(
        "*", "CASE WHEN blank THEN 'blank' WHEN again THEN 'duplicate' WHEN cut THEN 'truncated' ELSE '' END AS fault",
        "CASE WHEN initial IN ('s', 'u', 'a') THEN initial ELSE 'x' END AS kind",
    ).selectExpr(
        "*", "CASE WHEN fault IN ('blank', 'duplicate') THEN '-' WHEN cut THEN upper(kind) ELSE kind END AS symbol"
    )
    found = facts.groupBy("conv_id").agg(
        F.coalesce(F.expr("max(turn) - min(turn) + 1 - size(collect_set(turn))"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("turn", "role", "said", "again", "initial", "symbol"))).alias("rows"),
    ).selectExpr(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "array_join(rows.initial, '') AS initials",
        "reverse(array_join(rows.symbol, '')) AS backwards",
    ).withColumn(
        "illegal", (F.length("initials") - 1 - F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long")
    )
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strings = found.select("backwards").distinct().repartitionByRange(tasks, "backwards").sortWithinPartitions("backwards")
    repairs = strings.mapInArrow(
        _cheapest_edits, "backwards string, cost long, audit string, turns array<struct<row: int, role: string>>"
    )
    report = found.join(repairs, "backwards").drop("backwards", "initials").withColumnRenamed("conv_id", "id")
    texts = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "said", "text"))).alias("rows")
    )
    out = report.join(texts, F.col("id").eqNullSafe(F.col("conv_id"))).selectExpr(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        "transform(turns, t -> struct(coalesce(t.role, rows[t.row].role) AS role, "
        "coalesce(rows[t.row].text, '') AS text)) AS repaired",
    )
    if conversations is None:
        return out
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return every.join(out, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired", F.array().cast(out.schema["repaired"].dataType)).alias("repaired"),
    )
