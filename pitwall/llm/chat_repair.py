"""Repair conversations so that users and assistants take turns, at the least cost.

Rows that are blank or say again what was said must go; other rows may stay, change their
role or go, and empty turns may be added. :func:`cheapest_edits` finds the cheapest list of
edits by depth-first branch and bound:

* an explicit stack holds the open prefixes of the edit list, in alphabetical order;
* a suffix lower bound, the cost of the remaining rows if the conversation might end after
  any turn, drops prefixes that cannot beat the best complete list (the incumbent);
* a table of the least cost seen per place in the rows and last speaker drops prefixes that
  an earlier, alphabetically smaller one dominates.

When the stack is empty, the incumbent is proved to be the cheapest. Equal patterns of roles
and faults need the same edits, so each Python worker remembers what it solved.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What each edit costs, and a cut-off text that stays.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
# Who may speak after whom, by initials; "" is the beginning.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
# Who is added or takes over at that point: never the system.
TURN_OF = {"": "u", "s": "u", "u": "a", "a": "u"}
# A conversation ends with the assistant, or is empty.
MAY_END = ("", "a")
NAMES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\v\f\r"

Move = tuple[str, int, str, int]  # edit, rows it uses up, last speaker, cost


def _moves(row: str | None, last: str) -> list[Move]:
    """Edits possible before ``row`` (None: after the last one), in alphabetical order.

    A row is the initial of its role, upper case if its text is cut off, or x if it must go.
    """
    insert = ("I", 0, TURN_OF[last], INSERT)
    if row is None:
        return [insert]
    moves = [("D", 1, last, DELETE), insert]
    if row != "x":
        extra = CUT_OFF if row.isupper() else 0
        if row.lower() in MAY_FOLLOW[last]:
            moves.append(("K", 1, row.lower(), extra))
        moves.append(("R", 1, TURN_OF[last], REROLE + extra))
    return moves


def _suffix_bounds(pattern: str) -> list[dict[str, int]]:
    """The least cost of the rows from each place on, by last speaker, if any turn may be the
    last."""
    bounds = [dict.fromkeys(MAY_FOLLOW, 0)]
    for row in reversed(pattern):
        after = bounds[-1]
        used = {last: min(c + after[to] for _, n, to, c in _moves(row, last) if n) for last in MAY_FOLLOW}
        once = {last: min(used[last], INSERT + used[TURN_OF[last]]) for last in used}
        bounds.append({last: min(once[last], INSERT + once[TURN_OF[last]]) for last in used})
    return bounds[::-1]


@lru_cache(maxsize=50_000)
def cheapest_edits(pattern: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair; of equally cheap ones the first alphabetically.

    Edits are K (keep), R (change role), D (delete) and I (insert), one letter each.
    """
    bounds, n = _suffix_bounds(pattern), len(pattern)

    def options(at: int, last: str, cost: int) -> list[tuple[int, Move]]:
        """Moves with the least total cost that each still allows."""
        found = _moves(pattern[at] if at < n else None, last)
        return [(cost + m[3] + bounds[at + m[1]][m[2]], m) for m in found]

    # A dive along the most promising edits limits the search from the start.
    at, last, limit = 0, "", 0
    while at < n or last not in MAY_END:
        _, (_, used, last, cost) = min(options(at, last, limit))
        at, limit = at + used, limit + cost
    limit += 1

    best: tuple[int, str] = (0, "")
    edits: list[str] = []
    least: dict[tuple[int, str], int] = {}
    stack: list[tuple[int, str, int, str, int]] = [(0, "", 0, "", 0)]
    while stack:
        depth, edit, at, last, cost = stack.pop()
        if cost + bounds[at][last] >= limit or cost >= least.get((at, last), limit):
            continue
        least[at, last] = cost
        del edits[max(0, depth - 1):]
        edits.append(edit)
        if at == n and last in MAY_END:
            best, limit = (cost, "".join(edits)), cost
            continue
        for total, (name, used, to, extra) in reversed(options(at, last, cost)):
            if total < limit:
                stack.append((depth + 1, name, at + used, to, cost + extra))
    return best


def _plan(edits: str, pattern: str) -> tuple[list[int], list[str | None]]:
    """For each turn of the repaired conversation: its row (-1: new) and new role, if any."""
    rows, roles, at, last = [], [], 0, ""
    for edit in edits:
        if edit in "IR":
            last = TURN_OF[last]
            roles.append(NAMES[last])
        elif edit == "K":
            last = pattern[at].lower()
            roles.append(None)
        if edit != "D":
            rows.append(-1 if edit == "I" else at)
        at += edit != "I"
    return rows, roles


SOLVED = "cost bigint, audit string, at array<int>, roles array<string>"


def _solve(patterns: pd.Series) -> pd.DataFrame:
    solved = [cheapest_edits(p) for p in patterns]
    plans = [_plan(edits, p) for (_, edits), p in zip(solved, patterns, strict=True)]
    return pd.DataFrame({
        "cost": [c for c, _ in solved], "audit": [e for _, e in solved],
        "at": [rows for rows, _ in plans], "roles": [roles for _, roles in plans],
    })


def _symbol(row: Column) -> Column:
    """How :func:`cheapest_edits` names a row."""
    role = F.when(row["initial"].isin("u", "a", "s"), row["initial"]).otherwise(F.lit("o"))
    return F.when(row["fault"].isin("blank", "duplicate"), "x").when(row["fault"] == "truncated", F.upper(role)).otherwise(role)


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and
    its cheapest repair.

    Rows come in the order of ``turn`` (null first), then role and text. A row's fault is the
    first of: ``blank`` (no visible text), ``duplicate`` (role and text stand earlier),
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Null roles and texts count as one
    space; rows with a null conv_id are one conversation. ``conversations`` lists further
    conv_ids to report, even without rows. Other columns are ignored.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), the
    number of rows with each fault, ``illegal`` (neighbours whose roles may not follow each
    other), ``cost``, ``audit`` (the edits' initials) and ``repaired``, an array of (role,
    text). A conversation is one record: it is repaired in one task.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    # Dealt by conversation once, for both the search for repeated texts and the grouping.
    rows = rows.repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(end == "", "blank").when(F.col("_again"), "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = rows.withColumn("_again", again).select(
        "conv_id", F.struct("turn", "role", "text", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")).alias("row")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    turn = F.col("row.turn")
    chats = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("row")).alias("rows"),
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.size(F.collect_set(turn)), F.lit(0)).cast("long").alias("gaps"),
    )
    pairs = F.transform("rows", lambda r, i: F.concat(F.get("rows", i - 1)["initial"], r["initial"]))

    def number(of: Column, name: str) -> Column:
        return F.size(of).cast("long").alias(name)

    solved = chats.select(
        "conv_id", "gaps", "rows",
        *[number(F.expr(f"filter(rows, r -> r.fault = '{kind}')"), kind) for kind in ("blank", "duplicate", "truncated")],
        number(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")), "illegal"),
        F.pandas_udf(_solve, SOLVED)(F.array_join(F.transform("rows", _symbol), "")).alias("_s"),
    )

    def turn_of(p: Column) -> Column:
        row = F.get("rows", p["at"])
        return F.struct(F.coalesce(p["roles"], row["role"]).alias("role"), F.coalesce(row["text"], F.lit("")).alias("text"))

    repaired = F.transform(F.arrays_zip(F.col("_s.at").alias("at"), F.col("_s.roles").alias("roles")), turn_of)
    return solved.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "_s.cost", "_s.audit", repaired.alias("repaired")
    )
