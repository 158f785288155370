"""Chat formatting of logged conversations without their earlier snapshots.

A service that logs a conversation after every turn leaves a log for each stage
of it.  Every log that another one continues is such a snapshot, and only the
longest logs are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import saved

#: Opens a turn, before the role, and closes it.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup; markers inside the role or the text are split by a space so that they stay text."""
    plain = [F.regexp_replace(F.coalesce(part, F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >") for part in (role, text)]
    return F.concat(F.lit(TURN_START), plain[0], F.lit("\n"), plain[1], F.lit(TURN_END))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` and two hashes of the first ``depth`` turns, for every turn.

    Each turn is hashed with its place, and the hashes are combined by exclusive
    or, so that a prefix costs one more step than the one before it.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    content = [F.coalesce(F.col(name).cast("string"), F.lit("\0null")) for name in ("role", "text")]
    placed = turns.withColumn("depth", F.row_number().over(order))
    hashed = placed.select(
        *turns.columns, "depth", F.xxhash64("depth", *content).alias("one"), F.xxhash64(F.lit("second"), "depth", *content).alias("two")
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return hashed.select("conv_id", "depth", F.bit_xor("one").over(so_far).alias("one"), F.bit_xor("two").over(so_far).alias("two"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer log continues: ``conv_id``, ``n_turns``, ``n_logs`` and ``text``.

    Turns are ordered by ``turn``, then by role and text.  A turn that is logged
    twice in one conversation counts once.  Of equal conversations the smallest
    ``conv_id`` stays, and ``n_logs`` counts them.  Nothing tells which rows without
    ``conv_id`` belong together, so each is rendered as a conversation of one turn.
    A NULL role or text is an empty one.  Other columns are ignored, and no rows
    give no rows.
    """
    chat = rendered_turn(F.col("role"), F.col("text"))
    one = F.lit(1).cast("long")
    alone = turns.where("conv_id is null").select("conv_id", one.alias("n_turns"), one.alias("n_logs"), chat.alias("text"))
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    prefixes = saved(turn_prefixes(turns), "turn-prefixes")
    whole = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "one", "two")).alias("last")).select("conv_id", "last.*")
    logs = whole.groupBy("depth", "one", "two").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs"))
    ends = whole.select("conv_id", F.col("depth").alias("n_turns"))
    inner = prefixes.join(ends, "conv_id").where("depth < n_turns").select("depth", "one", "two").distinct()
    longest = logs.join(inner, ["depth", "one", "two"], "left_anti").select(
        "conv_id", F.col("depth").cast("long").alias("n_turns"), "n_logs"
    )
    rendered = turns.select("conv_id", F.struct("turn", "role", "text", chat.alias("chat")).alias("said"))
    whole_logs = (
        rendered.join(longest, "conv_id")
        .groupBy("conv_id", "n_turns", "n_logs")
        .agg(F.array_join(F.sort_array(F.collect_list("said"))["chat"], "\n").alias("text"))
    )
    return whole_logs.union(alone)
