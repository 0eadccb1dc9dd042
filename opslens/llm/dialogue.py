"""Training dialogues from every participant's point of view.

For each speaker of a conversation, the dialogue is rendered with that speaker as the assistant and all others as
named users, and the spans to learn from are the assistant's words. Long dialogues come in numbered parts of
consecutive turns, and parts in which turn numbers are missing or repeated many times in numbered sections, so that
none outgrows a task; strung together, they are the whole dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslens.llm.tables import written

TURNS = 64  # in a part
SYSTEM = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rendered_turn(turn: Column, speaker: Column) -> Column:
    """One turn as ``head, body, tail, learn``. Turn marks inside a text are broken by a space."""
    own = F.coalesce(turn["role"] == speaker, F.lit(False))
    name = F.regexp_replace(F.coalesce(turn["role"], F.lit("unknown")), r"[^\p{L}\p{N}_.-]+", "_")
    head = F.when(own, "assistant").when(turn["role"] == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name))
    body = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.struct(
        F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), body.alias("body"), F.lit(CLOSE + "\n").alias("tail"), own.alias("learn")
    )


def in_sections(turns: DataFrame, size: int) -> DataFrame:
    """``turns`` with the ``section`` of their part: 0, or in parts of more than ``size`` rows every ``size`` rows the next.

    Only such parts are sorted, over all tasks; a row's place is its place in its task after the counts of the tasks before.
    """
    part = ["conv_id", "part"]

    def same(other: DataFrame, *columns: str) -> Column:
        """Equality with ``other``, whose columns end in ``_of``; a missing conversation id is one too."""
        equal = F.col("conv_id").eqNullSafe(other["conv_id_of"])
        for name in columns:
            equal &= F.col(name) == other[f"{name}_of"]
        return equal

    counts = turns.groupBy(*part).agg(F.count("*").alias("rows")).where(F.col("rows") > size)
    long_parts = written(counts.select(F.col("conv_id").alias("conv_id_of"), F.col("part").alias("part_of")), "long-parts")
    order = [*part, "turn", "role", "text"]
    placed = written(
        turns.join(long_parts, same(long_parts, "part"), "left_semi").repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("task", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1)),
        "long-parts-in-order",
    )
    earlier = Window.partitionBy(*part).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(*part, "task").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
        .withColumn("offset", F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first"))
        .select(*(F.col(name).alias(f"{name}_of") for name in (*part, "task")), "offset")
    )
    cut = placed.join(starts, same(starts, "part", "task")).withColumn("section", F.expr(f"(place + offset) div {size}"))
    short = turns.join(long_parts, same(long_parts, "part"), "left_anti").withColumn("section", F.lit(0).cast("long"))
    return short.unionByName(cut.select(*short.columns))


def perspectives(conversations: DataFrame, turns_per_part: int = TURNS) -> DataFrame:
    """Every conversation once for each participant: ``conv_id, assistant, part, section, turns, dialogue,
    learn_spans``.

    ``conversations`` has ``conv_id, turn, role, text``; the role names the speaker. The system speaks in every rendering
    but is no participant. ``learn_spans`` are the code-point ranges (end exclusive) of the assistant's words and their end
    mark. Repeated rows count once; turns with the same number are ordered by speaker and text, and turns without a number
    form the first part. A part of more than ``turns_per_part`` rows comes in sections of so many. A turn without a speaker is spoken by the user ``unknown``. Conversations in which only
    the system or nobody named speaks have no participant and give no row.
    """
    turns = conversations.select("conv_id", "turn", "role", "text").distinct()
    numbered = turns.withColumn("part", F.coalesce(F.expr(f"turn div {turns_per_part}"), F.lit(-1)))
    parts = in_sections(written(numbered, "dialogue-turns"), turns_per_part).groupBy("conv_id", "part", "section").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("said")
    )
    speakers = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("assistant")).distinct()
    shown = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn(
        "pieces", F.transform("said", lambda turn: rendered_turn(turn, F.col("assistant")))
    )
    length = lambda piece, *names: sum((F.length(piece[n]) for n in names), F.lit(0))
    walked = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("spans")),
        lambda so_far, piece: F.struct(
            (so_far["at"] + length(piece, "head", "body", "tail")).alias("at"),
            F.when(
                piece["learn"],
                F.concat(so_far["spans"], F.array(F.struct(
                    (so_far["at"] + length(piece, "head")).alias("start"),
                    (so_far["at"] + length(piece, "head", "body") + len(CLOSE)).alias("end"),
                ))),
            ).otherwise(so_far["spans"]).alias("spans"),
        ),
    )
    dialogue = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], p["tail"])), "")
    return shown.select(
        "conv_id", "assistant", "part", "section", F.size("said").alias("turns"), dialogue.alias("dialogue"), walked["spans"].alias("learn_spans")
    )
