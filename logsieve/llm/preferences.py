"""Preference pairs as prompt and masked completions.

The chosen and the rejected conversation of a pair share their first turns.
These are rendered once as the prompt; what follows is rendered for each side
as a list of segments with a mask that tells which of them are learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _render(turns: str) -> str:
    return f"array_join(transform({turns}, t -> concat('<|', t.role, '|>\\n', t.text, '\\n')), '')"


def _segments(turns: str) -> Column:
    return F.expr(f"""flatten(transform({turns}, t -> array(
        named_struct('text', concat('<|', t.role, '|>\\n'), 'learned', false),
        named_struct('text', concat(t.text, '\\n'), 'learned', t.role = '{LEARNED_ROLE}'))))""")


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row a pair: id, prompt, chosen, rejected, n_common, chosen_text, rejected_text.

    Both inputs have the columns id, ``turn``, ``role`` and ``text``; rows with
    the same id make up a pair. ``prompt`` renders the longest run of first
    turns that both sides share; ``chosen`` and ``rejected`` are arrays of
    (text, learned) for the rest, in which only what the assistant says is
    learned. A null role or text counts as empty, null turns stand last,
    exact repeats of a row count once, and turns of equal number stand in order
    of role and text. A side without rows, or without turns after the prompt,
    gives an empty array. Rows with a null id are no pair and are left out.
    """
    def side(df: DataFrame, kept: bool) -> DataFrame:
        turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        return df.where(F.col(id_col).isNotNull()).select(F.col(id_col), F.lit(kept).alias("_chosen"), turn.alias("_turn"))

    ordered = "transform(array_sort(array_distinct({0})), t -> named_struct('role', t.role, 'text', t.text))"
    both = (side(chosen, True).unionByName(side(rejected, False)).groupBy(id_col)
            .agg(F.collect_list(F.when(F.col("_chosen"), F.col("_turn"))).alias("_c"),
                 F.collect_list(F.when(~F.col("_chosen"), F.col("_turn"))).alias("_r"))
            .withColumns({"_c": F.expr(ordered.format("_c")), "_r": F.expr(ordered.format("_r"))}))
    # zip_with pads the shorter side with null, which is unequal to any turn.
    unequal = F.expr("array_position(zip_with(_c, _r, (c, r) -> c <=> r), false)")
    common = F.when(unequal > 0, unequal - 1).otherwise(F.size("_c")).cast("int")
    return (both.withColumn("n_common", common)
            .withColumns({"_p": F.expr("slice(_c, 1, n_common)"),
                          "_c": F.expr("slice(_c, n_common + 1, size(_c))"),
                          "_r": F.expr("slice(_r, n_common + 1, size(_r))")})
            .select(F.col(id_col), F.expr(_render("_p")).alias("prompt"),
                    _segments("_c").alias("chosen"), _segments("_r").alias("rejected"), "n_common",
                    F.expr(_render("_c")).alias("chosen_text"), F.expr(_render("_r")).alias("rejected_text")))
