"""Repairing the roles of chat turns at least cost, and rendering them for training.

A legal conversation is an optional system message, then user and assistant in
turn, from the user on. Where turns break that order, dynamic programming over
the legal states picks the cheapest repairs: merging a turn into the message
before it, giving it another role, or putting an empty message before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.store import sized, stored
from quire.operators.numbering import number_rows

#: States are the role of the last message; the first is the start of a conversation.
ROLES = ("", "system", "user", "assistant")
FOLLOWS = ((1, 2), (2,), (3,), (2,))

#: What repairs cost. A turn without a known role has to get one anyway.
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1

#: Rows that are handled together; longer conversations are cut into chunks.
CHUNK_ROWS, BUCKET_ROWS = 1000, 20_000

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def render_conversations(turns: DataFrame) -> DataFrame:
    """One row per row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), repaired and rendered.

    Adds ``new_role``; ``repair``, what was done (null, or ``merge``,
    ``relabel`` and ``insert`` joined by ``+``); ``place``, the row's position
    among those of its turn number; and ``rendered``. Joined in order of turn
    and place, the rendered parts of a conversation are its whole text.

    Roles are read without case and outer white space. Turns without a number
    come last; rows of one turn number stand in order of role and text,
    repeated ones too. A null text counts as empty. Rows without a ``conv_id``
    form one conversation. Markers within texts are split by a space, so that no
    text can open or close a message. Other columns are left out.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    turns = in_chunks(turns)
    buckets = max(1, -(-turns.count() // BUCKET_ROWS))
    bucket = F.pmod(F.xxhash64("conv_id", "chunk"), F.lit(buckets)).alias("bucket")
    costs = (
        turns.where("is_long")
        .groupBy(bucket)
        .applyInArrow(
            _chunk_costs,
            "conv_id long, chunk long, costs array<double>, first_turn long, last_turn long, "
            "last_rows long, only_turn boolean",
        )
    )
    # one row per thousand rows is left of a long conversation
    ends = stored(
        costs.groupBy("conv_id").applyInArrow(
            _chunk_ends, "end_id long, end_chunk long, enter int, leave int, first_place long"
        ),
        "chunk-ends",
    )
    same = F.col("conv_id").eqNullSafe(F.col("end_id")) & (F.col("chunk") == F.col("end_chunk"))
    return (
        turns.join(sized(ends), same, "left")
        .drop("end_id", "end_chunk")
        .groupBy(bucket)
        .applyInArrow(
            _render,
            "conv_id long, turn long, place int, role string, new_role string, repair string, "
            "text string, rendered string",
        )
    )


def in_chunks(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``number`` in order, and the ``chunk`` of their conversation.

    Chunks are cut by row, so none is large, whatever the turn numbers are.
    ``is_long`` marks conversations of more than one chunk.
    """
    order = [F.col("conv_id")]
    for name in ("turn", "role", "text"):
        order += [F.col(name).isNull(), F.col(name)]
    numbered = number_rows(turns, order, "number")
    long = (
        numbered.groupBy("conv_id")
        .agg(F.min("number").alias("first_number"), F.count("*").alias("rows"))
        .where(F.col("rows") > CHUNK_ROWS)
        .select(F.col("conv_id").alias("long_id"), "first_number")
    )
    long = stored(long, "long-conversations")
    chunk = F.floor((F.col("number") - F.col("first_number")) / CHUNK_ROWS).cast("long")
    return (
        numbered.join(sized(long), F.col("conv_id").eqNullSafe(F.col("long_id")), "left")
        .withColumn("chunk", F.coalesce(chunk, F.lit(0).cast("long")))
        .withColumn("is_long", F.col("first_number").isNotNull())
        .drop("long_id", "first_number")
    )


def steps(role: str | None, state: int) -> dict[int, tuple[int, str, int]]:
    """For each role a turn may take after ``state``: cost, repair, and the role of an inserted message."""
    known = (role or "").strip().lower()
    found = {}
    for new in (1, 2, 3):
        named = 0 if known == ROLES[new] else RELABEL if known in ROLES[1:] else NAME
        label = "relabel" if named else ""
        options = []
        if new in FOLLOWS[state]:
            options.append((named, label, 0))
        if state == new:
            options.append((named + MERGE, "+".join(filter(None, (label, "merge"))), 0))
        for between in FOLLOWS[state]:
            if new in FOLLOWS[between]:
                options.append((named + INSERT, "+".join(filter(None, (label, "insert"))), between))
        if options:
            found[new] = min(options)
    return found


def cheapest(roles: list[str | None], enter: int, leave: int | None = None) -> tuple[list[float], list[int]]:
    """Least cost to end in each state after ``roles``, and the states on the way to ``leave``.

    Without ``leave`` the cheapest end is taken, the earlier role on a tie.
    """
    cost = [inf] * len(ROLES)
    cost[enter] = 0
    came: list[list[int]] = []
    for role in roles:
        reached, before = [inf] * len(ROLES), [0] * len(ROLES)
        for state, so_far in enumerate(cost):
            if so_far < inf:
                for new, (step, _, _) in steps(role, state).items():
                    if so_far + step < reached[new]:
                        reached[new], before[new] = so_far + step, state
        cost = reached
        came.append(before)
    state = cost.index(min(cost)) if leave is None else leave
    path = [state]
    for before in reversed(came):
        path.append(before[path[-1]])
    return cost, path[::-1]


def _chunks(table: pa.Table) -> Iterator[tuple[tuple, list[dict]]]:
    """The rows of each chunk of a conversation, in order."""
    rows = table.sort_by("number").to_pylist()
    yield from ((key, [*part]) for key, part in groupby(rows, lambda row: (row["conv_id"], row["chunk"])))


def _chunk_costs(table: pa.Table) -> pa.Table:
    """Per chunk the least cost from every state to every other, and the turn numbers at its ends."""
    rows = []
    for (conv, chunk), part in _chunks(table):
        roles = [row["role"] for row in part]
        costs = [cost for state in range(len(ROLES)) for cost in cheapest(roles, state)[0]]
        first, last = part[0]["turn"], part[-1]["turn"]
        last_rows = sum(row["turn"] == last for row in part)
        rows.append(
            {
                "conv_id": conv,
                "chunk": chunk,
                "costs": costs,
                "first_turn": first,
                "last_turn": last,
                "last_rows": last_rows,
                "only_turn": last_rows == len(part),
            }
        )
    types = [("conv_id", pa.int64()), ("chunk", pa.int64()), ("costs", pa.list_(pa.float64()))]
    types += [(name, pa.int64()) for name in ("first_turn", "last_turn", "last_rows")] + [("only_turn", pa.bool_())]
    return pa.Table.from_pylist(rows, schema=pa.schema(types))


def _chunk_ends(table: pa.Table) -> pa.Table:
    """The states in which the cheapest repair of a long conversation enters and leaves each chunk.

    ``first_place`` counts the rows of earlier chunks that share the turn number of a chunk's first row.
    """
    chunks = table.sort_by("chunk").to_pylist()
    size = len(ROLES)
    best, came = [0.0] + [inf] * (size - 1), []
    for chunk in chunks:
        through = [[best[a] + chunk["costs"][a * size + b] for a in range(size)] for b in range(size)]
        came.append([options.index(min(options)) for options in through])
        best = [min(options) for options in through]
    places, turn, held = [], None, 0
    for chunk in chunks:
        places.append(held if chunk["first_turn"] == turn else 0)
        turn, held = chunk["last_turn"], chunk["last_rows"] + (places[-1] if chunk["only_turn"] else 0)
    state, rows = best.index(min(best)), []
    for chunk, before, place in zip(reversed(chunks), reversed(came), reversed(places), strict=True):
        enter = before[state]
        ends = {"end_id": chunk["conv_id"], "end_chunk": chunk["chunk"], "enter": enter, "leave": state}
        rows.append(ends | {"first_place": place})
        state = enter
    rows[0]["leave"] *= -1  # marks the end of the conversation
    types = [("end_id", pa.int64()), ("end_chunk", pa.int64()), ("enter", pa.int32()), ("leave", pa.int32())]
    types.append(("first_place", pa.int64()))
    return pa.Table.from_pylist(rows, schema=pa.schema(types))


def _render(table: pa.Table) -> pa.Table:
    rows = []
    for (_, _), part in _chunks(table):
        enter, leave = part[0]["enter"] or 0, part[0]["leave"]
        is_last = leave is None or leave < 0
        _, path = cheapest([row["role"] for row in part], enter, None if leave is None else abs(leave))
        place, turn = (part[0]["first_place"] or 0) - 1, part[0]["turn"]
        for i, row in enumerate(part):
            state, new = path[i], path[i + 1]
            _, repair, between = steps(row["role"], state)[new]
            text = (row["text"] or "").replace(OPEN, "<| im_start|>").replace(CLOSE, "<| im_end|>")
            if "merge" in repair:
                rendered = "\n" + text
            else:
                rendered = f"{CLOSE}\n" if state else ""
                if between:
                    rendered += f"{OPEN}{ROLES[between]}\n{CLOSE}\n"
                rendered += f"{OPEN}{ROLES[new]}\n{text}"
            if is_last and i == len(part) - 1:
                rendered += f"{CLOSE}\n"
            place = place + 1 if row["turn"] == turn else 0
            turn = row["turn"]
            rows.append(
                {
                    "conv_id": row["conv_id"],
                    "turn": turn,
                    "place": place,
                    "role": row["role"],
                    "new_role": ROLES[new],
                    "repair": repair or None,
                    "text": row["text"],
                    "rendered": rendered,
                }
            )
    longs, texts = ("conv_id", "turn"), ("role", "new_role", "repair", "text", "rendered")
    types = [(n, pa.int64()) for n in longs] + [("place", pa.int32())] + [(n, pa.string()) for n in texts]
    return pa.Table.from_pylist(rows, schema=pa.schema(types))
