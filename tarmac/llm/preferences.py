"""Chat formatting for preference training.

A chosen and a rejected conversation usually share their first turns. Those are
rendered once as the prompt; what follows in either becomes a completion, cut
into segments that say whether a model should learn from them. Everything is a
column expression, so a pair never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: open, role, middle, text, close."""

    open: str = "<|"
    middle: str = "|>\n"
    close: str = "<|end|>\n"
    learned_role: str = "assistant"

    def head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.open), F.coalesce(turn["role"], F.lit("")), F.lit(self.middle))

    def body(self, turn: Column) -> Column:
        return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(self.close))


def collect_turns(turns: DataFrame, key: str = "conv_id", turn: str = "turn") -> DataFrame:
    """One row for each conversation: its key and `turns`, an array of (role, text).

    Turns are in order of their number, those with equal numbers in order of
    role and text; a turn that is repeated in all of these counts once. Rows
    without a number or without both role and text are left out. A conversation
    is one training example, so it fits in one row.
    """
    said = turns.where(F.col(turn).isNotNull() & (F.col("role").isNotNull() | F.col("text").isNotNull()))
    ordered = F.array_sort(F.collect_set(F.struct(F.col(turn).alias("at"), "role", "text")))
    return said.groupBy(key).agg(ordered.alias("turns")).select(
        key, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


def format_preferences(pairs: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """`pairs` with its columns chosen and rejected turned into a prompt and two completions.

    Both columns are arrays of (role, text). In their place come
    - prompt_turns and prompt: the longest common prefix of turns, rendered;
    - chosen and rejected: the other turns, as an array of (text, learned).
      Turn headings and the turns of other roles are masked: learned is false.
    Turns are equal if role and text are, nulls being equal to each other. A
    null conversation has no turns. If one conversation is a prefix of the
    other, its completion is an empty array. A null role or text is rendered as
    empty. Columns of `pairs` that bear a new name, in any case, are replaced.
    """
    empty = lambda c: F.coalesce(F.col(c), F.slice(F.coalesce("chosen", "rejected"), 1, 0))
    pairs = pairs.withColumns({"chosen": empty("chosen"), "rejected": empty("rejected")})
    both = F.arrays_zip(F.col("chosen").alias("chosen"), F.col("rejected").alias("rejected"))
    size = F.coalesce(F.least(F.size("chosen"), F.size("rejected")), F.lit(0))
    same = F.transform(
        F.slice(both, 1, F.greatest(size, F.lit(0))),
        lambda t: t["chosen"]["role"].eqNullSafe(t["rejected"]["role"]) & t["chosen"]["text"].eqNullSafe(t["rejected"]["text"]),
    )
    differs = F.array_position(same, F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.greatest(size, F.lit(0))).cast("int")
    pairs = pairs.withColumn("prompt_turns", shared)

    def completion(column: str) -> Column:
        rest = F.slice(column, F.col("prompt_turns") + 1, F.greatest(F.size(column), F.lit(1)))
        segments = F.transform(
            rest,
            lambda t: F.array(
                F.struct(template.head(t).alias("text"), F.lit(False).alias("learned")),
                F.struct(template.body(t).alias("text"), t["role"].eqNullSafe(template.learned_role).alias("learned")),
            ),
        )
        return F.coalesce(F.flatten(segments), F.array().cast("array<struct<text:string,learned:boolean>>"))

    prompt = F.transform(F.slice("chosen", 1, F.col("prompt_turns")), lambda t: F.concat(template.head(t), template.body(t)))
    other = [c for c in pairs.columns if c.lower() not in ("chosen", "rejected", "prompt", "prompt_turns")]
    return pairs.select(
        *other, "prompt_turns", F.coalesce(F.array_join(prompt, ""), F.lit("")).alias("prompt"),
        completion("chosen").alias("chosen"), completion("rejected").alias("rejected"),
    )
