"""Turn dialogues of several speakers into chat examples, one for each speaker's point of view.

In a speaker's view their turns are the assistant's, all others come from named
users, and system turns stay what they are.  The mask spans mark what a model
should learn: the speaker's own words and the end mark after them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, NAMELESS = "system", "unknown"
OWN = f"{START}assistant\n"  # what stands before a speaker's own turns


def escaped(text: Column) -> Column:
    """Text that can't be taken for the start or end of a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def other_header(speaker: Column) -> Column:
    """What stands before the turns of a speaker in the views of others."""
    name = F.translate(escaped(speaker), "\r\n", "  ")
    return F.concat(F.lit(START), F.when(speaker == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))


def rotate_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """Render every dialogue (conv_id, turn, role, text) once for each speaker in it.

    Returns conv_id, speaker, part, n_turns, text and masks, an array of
    (start, end) in code points of ``text``.  Dialogues stay whole (part 0)
    unless ``part_turns`` is given: then they are cut after every so many turn
    numbers, and the parts follow each other without loss.

    Rows that repeat a turn exactly count once, and different rows with one turn
    number are ordered by speaker and text.  A NULL role is the speaker
    "unknown", NULL text is empty, rows without a turn number come first (with
    ``part_turns``, in a part NULL of their own), and rows without conv_id form
    one dialogue.  Marks of turns inside a text or name are escaped.  A dialogue
    of system turns only has no speakers and so no rows.
    """
    part = F.lit(0).cast("long") if part_turns is None else F.floor(F.col("turn") / part_turns)
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(NAMELESS)).alias("speaker"), escaped(F.coalesce("text", F.lit(""))).alias("text")
    ).distinct().withColumn("part", part)

    # Where a turn lies in its speaker's view: after all earlier turns as others see them,
    # corrected for the other header of the speaker's own ones.
    header, spoken = F.length(other_header(F.col("speaker"))), F.length("text") + len(END)
    dialogue = Window.partitionBy("conv_id", "part").orderBy("turn", "speaker", "text")
    own = Window.partitionBy("conv_id", "part", "speaker").orderBy("turn", "text")
    at = F.coalesce(F.sum(header + spoken + 1).over(dialogue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = at + (F.row_number().over(own) - 1) * (len(OWN) - header) + len(OWN)
    placed = clean.withColumn("start", start.cast("int")).withColumn("end", (F.col("start") + spoken).cast("int"))
    parts = placed.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text", "start", "end"))).alias("turns"))

    views = clean.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("view_id"), F.col("speaker").alias("view")).distinct()
    seen = parts.join(views, F.col("conv_id").eqNullSafe(F.col("view_id")))
    pieces = F.transform("turns", lambda t: F.concat(F.when(t["speaker"] == F.col("view"), OWN).otherwise(other_header(t["speaker"])), t["text"], F.lit(END + "\n")))
    masks = F.transform(F.filter("turns", lambda t: t["speaker"] == F.col("view")), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end")))
    return seen.select(
        "conv_id", F.col("view").alias("speaker"), "part", F.size("turns").cast("long").alias("n_turns"), F.array_join(pieces, "").alias("text"), masks.alias("masks")
    )
