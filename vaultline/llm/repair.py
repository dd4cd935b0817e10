"""Repairs the structure of conversations by their cheapest edits.

A sound conversation may start with a system turn and then alternates between
user and assistant, ending with the assistant.  Each row is kept (K), gets
another role (R) or is deleted (D), and empty turns are inserted (I).  The
edits form a graph of places: how many rows are done, and which role came last.
A dynamic program finds the least cost from every place to the end.

Among equally cheap edits the least string of their initials is taken.  The
arcs of cheapest ways are ranked by their next one, two, four and more
initials, each time joining two ranks through a pointer of twice the length;
the ranks pick the first arc and the pointers give the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
KEEP, RETAG, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
#: Places between rows: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or changed turn takes in each place.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
ALLOWED = {"s": (START,), "u": (START, SYSTEM, ASSISTANT), "a": (USER,)}
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, rows array<struct<row: int, role: string>>"


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each row: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for row in zip(roles, texts):
        end = row[1].rstrip(SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if row in seen else "truncated" if end not in ".!?" else "")
        seen.add(row)
    return found


def edit_arcs(role: str, fault: str, place: int) -> list[tuple[str, int, int]]:
    """(initial, cost, next place) of what may happen to a row."""
    arcs = [("D", DELETE, place)]
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault else 0
        if place in ALLOWED.get(role[:1], ()):
            arcs.append(("K", KEEP + extra, AFTER[role[0]]))
        arcs.append(("R", RETAG + extra, NEXT[place]))
    return arcs


def cheapest_arcs(roles: list[str], found: list[str]) -> tuple[int, list[tuple[int, str, int]]]:
    """The least cost, and the arcs (from, initial, to) of all cheapest ways, by node and initial.

    Node ``4 * i + place`` stands before row ``i``.
    """
    n = len(roles)
    costs, ahead, arcs = [], None, []
    for i in range(n, -1, -1):
        if i == n:
            ways = [[] for _ in NEXT]
            least = [0, 99, 99, 0]
        else:
            ways = [edit_arcs(roles[i], found[i], place) for place in range(4)]
            least = [min(cost + ahead[to] for _, cost, to in way) for way in ways]
        # at most one insertion closes the gap to a user or assistant turn, two that from another place
        least[USER], least[ASSISTANT] = min(least[USER], INSERT + least[ASSISTANT]), min(least[ASSISTANT], INSERT + least[USER])
        least[START], least[SYSTEM] = (min(least[place], INSERT + least[USER]) for place in (START, SYSTEM))
        for place in range(4):
            here = [(initial, 4 * i + 4 + to) for initial, cost, to in ways[place] if cost + ahead[to] == least[place]]
            if INSERT + least[NEXT[place]] == least[place]:
                here.append(("I", 4 * i + NEXT[place]))
            arcs += [(4 * i + place, initial, to) for initial, to in sorted(here)]
        ahead = least
        costs.append(least[START])
    return costs[-1], arcs


def least_path(arcs: list[tuple[int, str, int]], nodes: int) -> list[tuple[int, str, int]]:
    """The path from node 0 whose initials are the least string."""
    end = len(arcs)
    first = np.full(nodes, end)
    source, initial, target = (np.array(column) for column in zip(*arcs)) if arcs else (np.empty(0, int),) * 3
    # written backwards, so that the first of a node's arcs, which has the least initial, stays
    first[source[::-1]] = np.arange(end)[::-1]
    # one more arc stands for the end and follows itself
    follows = np.append(first[target], end)
    rank = np.append(np.unique(initial, return_inverse=True)[1] + 1, 0)
    pointers = [follows]
    while (pointers[-1] != end).any():
        rank = np.unique(rank * (end + 5) + rank[pointers[-1]], return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    leaving = np.flatnonzero(source == 0)
    path = leaving[[rank[leaving].argmin()]] if len(leaving) else leaving
    for pointer in pointers:
        path = np.append(path, pointer[path])
    return [arcs[i] for i in path if i != end]


def plan(roles: list[str], texts: list[str]):
    """The columns of ``PLAN`` for one conversation.

    ``rows`` lists the repaired turns: the number of the row whose text they
    have, from 1, or 0 for an inserted one, and their role.
    """
    found = faults(roles, texts)
    initials = [role[:1] for role in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, arcs = cheapest_arcs(roles, found)
    path = least_path(arcs, 4 * len(roles) + 4)
    rows = [
        (0 if initial == "I" else node // 4 + 1, roles[node // 4] if initial == "K" else ROLES[to % 4])
        for node, initial, to in path if initial != "D"]
    return (*map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, "".join(initial for _, initial, _ in path), rows)


def repair(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id, turn, role, text``).

    ``gaps`` counts the turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault,
    ``illegal`` the neighbours whose roles can't follow each other.  ``cost``
    and ``audit`` are the cheapest edits, ``repaired`` the turns after them.

    Rows go by turn, nulls first, then role and text; repeated rows are
    duplicates.  A null role or text counts as empty; rows without a ``conv_id``
    are one conversation.  A conversation, like the training example that
    comes of it, has to fit into a task's memory.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("t"))
    numbers = F.array_distinct(F.filter("t.turn", lambda turn: turn.isNotNull()))
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)).otherwise(0)
    planned = whole.select("conv_id", gaps.cast("long").alias("gaps"), F.col("t.text").alias("texts"), F.udf(plan, PLAN, useArrow=False)("t.role", "t.text").alias("p"))
    texts = F.concat(F.array(F.lit("")), "texts")
    repaired = F.transform("p.rows", lambda row: F.struct(row["role"].alias("role"), F.get(texts, row["row"]).alias("text")))
    return planned.select("conv_id", "gaps", "p.blank", "p.duplicate", "p.truncated", "p.illegal", "p.cost", "p.audit", repaired.alias("repaired"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """The result of ``repair`` with a digest of the repaired turns in their place."""
    lines = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
