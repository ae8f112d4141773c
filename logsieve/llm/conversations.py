"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn. The
cheapest edits that lead there are a shortest path over a lattice, whose nodes say how many turns are read and
which role was written last. The path is found by auction: every node has a price, at first too low. A path grows
from its origin along the arc that looks cheapest; where even that arc costs more than the price of its node, the
price is raised and the path steps back. At the end the price of each node is what the rest of the way costs, so
that the arcs of all cheapest ways are just those whose cost equals the difference of prices. Among these ways
the one with the alphabetically first edits is followed.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
CUT_OFF = 5             # added for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)       # what was written last
WRITES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INK = r"[^\x20\x09-\x0D]"


def _arcs(turns: str, read: int, wrote: int) -> list[tuple[str, int, tuple[int, int] | None]]:
    """(edit, cost, next node) of every edit that a node allows, alphabetically. The end has no next node."""
    if read == len(turns) and wrote in (START, ASSISTANT):
        return [("", 0, None)]
    other = ASSISTANT if wrote == USER else USER
    arcs = [(INSERT, COST[INSERT], (read, other))]
    if read < len(turns):
        turn = turns[read]
        arcs.insert(0, (DELETE, COST[DELETE], (read + 1, wrote)))
        if turn != "-":
            extra = CUT_OFF if turn.isupper() else 0
            kept = WRITES.get(turn.lower(), {}).get(wrote)
            if kept is not None:
                arcs.append((KEEP, COST[KEEP] + extra, (read + 1, kept)))
            arcs.append((RENAME, COST[RENAME] + extra, (read + 1, other)))
    return arcs


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str) -> tuple[int, str, str]:
    """(cost, edits, roles written) for the turns of a conversation.

    A turn is given by the initial of its role, in upper case if its text is
    truncated; ``x`` is any other role and ``-`` a turn that must go. ``roles``
    has a letter for each edit: that of a new role, or ``.`` where none is given.
    """
    prices: dict[tuple[int, int] | None, int] = {None: 0}
    settled = {None}
    for read in range(len(turns), -1, -1):
        # No way to the end is cheaper than the cheapest one from the next turn on.
        least = min((prices[read + 1, w] for w in range(4)), default=0) if read < len(turns) else 0
        prices.update({(read, w): least for w in range(4)})
        for wrote in range(4):
            path = [(read, wrote)]
            while path[-1] not in settled:
                price, _, onwards = min((cost + prices[to], i, to) for i, (_, cost, to) in enumerate(_arcs(turns, *path[-1])))
                if price > prices[path[-1]]:
                    prices[path[-1]] = price
                    if len(path) > 1:
                        path.pop()
                else:
                    path.append(onwards)
            settled.update(path)
    at, edits, roles = (0, START), [], []
    while at is not None:
        edit, _, to = next(a for a in _arcs(turns, *at) if a[1] + prices[a[2]] == prices[at])
        edits.append(edit)
        if edit:
            roles.append("a" if to[1] == ASSISTANT else "u") if edit in (INSERT, RENAME) else roles.append(".")
        at = to
    return prices[0, START], "".join(edits), "".join(roles)


@F.pandas_udf(StructType().add("cost", LongType()).add("edits", StringType()).add("roles", StringType()))
def _repair(turns: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(t) for t in turns], columns=["cost", "edits", "roles"])


def _having(fault: str) -> Column:
    return F.size(F.filter("turns", lambda t: t.fault == fault)).cast("long").alias(fault)


def repair_conversations(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row a conversation: id, gaps, blank, duplicate, truncated, illegal, cost, edits, repaired.

    ``rows`` has the columns id, ``turn``, ``role`` and ``text``. Turns stand in
    order of their number, null first, and equal numbers in order of role and
    text. A turn is blank without a visible character, else a duplicate if role
    and text stood before, else truncated if it does not end in ``.``, ``!`` or
    ``?``; ``gaps`` are the numbers missing between the first and the last
    turn, ``illegal`` the neighbours whose roles may not follow one another.
    ``edits`` keeps (K), deletes (D), renames (R) or inserts (I) turns at the
    least ``cost``; ``repaired`` is the resulting array of (role, text). Null
    roles and texts count as empty, and rows without an id make up one
    conversation. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = rows.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # Dealt by conversation once: the search for earlier copies and the grouping need no further exchange.
    again = Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", rf"({INK})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(last == "", "blank").when(F.row_number().over(again) > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "fault", code.alias("code"), initial.alias("initial"))
    found = (turns.repartition("id").withColumn("fault", fault).groupBy("id")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"),
                  F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps")))
    pairs = F.zip_with(F.slice("turns", F.lit(1), F.size("turns") - 1), F.slice("turns", F.lit(2), F.size("turns")),
                       lambda a, b: F.concat(a.initial, b.initial))
    repair = _repair(F.array_join(F.transform("turns", lambda t: t.code), ""))
    found = found.withColumns({"illegal": F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long"), "repair": repair})
    # An edit's turn is the one after those that the edits before it have read.
    steps = F.filter(F.transform(F.sequence(F.lit(1), F.length("repair.edits")), lambda i: F.struct(
        F.substr("repair.edits", i, F.lit(1)).alias("edit"), F.substr("repair.roles", i, F.lit(1)).alias("role"),
        F.length(F.replace(F.substr("repair.edits", F.lit(1), i), F.lit(INSERT), F.lit(""))).alias("read"))), lambda s: s.edit != DELETE)
    source = lambda s: F.get("turns", s.read - 1)
    new_role = lambda s: F.when(s.role == "u", ROLES["u"]).when(s.role == "a", ROLES["a"]).otherwise(source(s).role)
    repaired = F.transform(steps, lambda s: F.struct(new_role(s).alias("role"), F.when(s.edit == INSERT, "").otherwise(source(s).text).alias("text")))
    return found.select(
        F.col("id").alias(id_col), "gaps", _having("blank"), _having("duplicate"), _having("truncated"), "illegal",
        "repair.cost", "repair.edits", repaired.alias("repaired"))
