"""Preference data from pairs of conversations: one prompt, two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Written before and after the text of a turn.
HEADER, END = "<|{role}|>\n", "<|end|>\n"


def preference_pairs(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text", learnt_role: str = "assistant") -> DataFrame:
    """Format each chosen conversation with the rejected one of the same id.

    Both tables hold one row per turn.  The longest run of turns that both
    begin with is rendered once as ``prompt``.  What follows is ``chosen`` and
    ``rejected``: lists of ``(text, learn)`` whose texts, joined, are the
    completion; only turns of ``learnt_role``, with the mark that ends them,
    are to be learnt.  ``shared_turns`` counts the turns of the prompt.

    Turns are ordered by number, then role and text, nulls first; a null role
    or text is rendered as empty.  Equal conversations have empty completions.
    Ids on one side only, and null ids, form no pair.  Other columns are ignored.
    """
    def turns(side: DataFrame, name: str) -> DataFrame:
        turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
        return side.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias(name))

    both = turns(chosen, "a").join(turns(rejected, "b"), "conv_id")
    said = lambda t: F.struct(t["role"], t["text"])
    equal = F.zip_with("a", "b", lambda a, b: F.coalesce(said(a) == said(b), F.lit(False))
                       & a.isNotNull() & b.isNotNull())
    first = F.array_position(equal, False)
    both = both.withColumn("shared", F.when(first == 0, F.size("a")).otherwise(first - 1).cast("int"))
    rest = lambda side: _segments(F.slice(side, F.col("shared") + 1, F.size(side)), learnt_role)
    prompt = F.array_join(F.transform(_segments(F.slice("a", F.lit(1), F.col("shared")), learnt_role),
                                      lambda s: s["text"]), "")
    return both.select("conv_id", F.col("shared").alias("shared_turns"), prompt.alias("prompt"),
                       rest("a").alias("chosen"), rest("b").alias("rejected"))


def _segments(turns: Column, learnt_role: str) -> Column:
    before, after = HEADER.split("{role}")
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit(before), t["role"], F.lit(after)).alias("text"), F.lit(False).alias("learn")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == learnt_role).alias("learn")))))
