"""Format preference pairs: one prompt, and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 256  # turns of a conversation in one output row
TURN_FORMAT = ("<|", "|>\n", "\n<|end|>\n")  # before the role, after it, after the text


def format_preferences(chosen: DataFrame, rejected: DataFrame, turns_per_piece: int = TURNS) -> DataFrame:
    """Render pairs of conversations for preference training.

    Both tables have ``pair_id``, ``turn`` (order within the conversation), ``role`` and ``text``. The longest common
    prefix of turns, equal in turn, role and text, becomes the prompt. What follows on either side is the
    completion. Returns ``pair_id``, ``piece``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and ``rejected_mask``.
    A mask lists ``start`` and ``length`` (in characters of its completion) of what the loss covers: the text and end mark of assistant turns.

    A pair is one row, piece 0. A conversation of more than ``turns_per_piece`` turns continues in further pieces,
    so that no task gathers an unbounded conversation; joined in order, the pieces give the whole.

    Null roles and texts read as empty strings and are equal to each other. If a turn number repeats in a conversation, its rows are one turn, with their
    texts in order of role and text. Conversations without a partner, null pair ids and null turns give no row. Equal
    conversations give a prompt and two empty completions.
    """
    sides = [_turns(table).withColumn("side", F.lit(side)) for side, table in enumerate((chosen, rejected))]
    both = sides[0].union(sides[1])
    # Places count distinct turns, so that gaps in the numbers do not matter to where pieces are cut.
    at = both.groupBy("pair_id", "turn").agg(
        F.max(F.when(F.col("side") == 0, F.col("said"))).alias("chosen"),
        F.max(F.when(F.col("side") == 1, F.col("said"))).alias("rejected"),
    )
    parted = at.groupBy("pair_id").agg(
        F.min(F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("turn"))).alias("parts_at"),
        F.count("chosen").alias("n_chosen"),
        F.count("rejected").alias("n_rejected"),
    )
    pairs = parted.where("n_chosen > 0 and n_rejected > 0").select("pair_id", "parts_at")
    placed = at.join(pairs, "pair_id").withColumn("piece", F.floor(F.col("turn") / turns_per_piece))
    shared = F.col("parts_at").isNull() | (F.col("turn") < F.col("parts_at"))
    pieces = placed.groupBy("pair_id", "piece").agg(
        _in_order(F.when(shared, F.col("chosen"))).alias("prompt"),
        _in_order(F.when(~shared, F.col("chosen"))).alias("chosen"),
        _in_order(F.when(~shared, F.col("rejected"))).alias("rejected"),
    )
    return pieces.select(
        "pair_id",
        "piece",
        _text("prompt").alias("prompt"),
        _text("chosen").alias("chosen"),
        _mask("chosen").alias("chosen_mask"),
        _text("rejected").alias("rejected"),
        _mask("rejected").alias("rejected_mask"),
    )


def _turns(table: DataFrame) -> DataFrame:
    """One row per pair and turn; ``said`` lists the role and text of its rows (one, unless the turn number repeats)."""
    said = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = table.where("pair_id is not null and turn is not null").select("pair_id", "turn", said.alias("one"))
    return rows.groupBy("pair_id", "turn").agg(F.array_sort(F.collect_list("one")).alias("said"))


def _in_order(said: Column) -> Column:
    """Messages of a piece in turn order."""
    kept = F.collect_list(F.when(said.isNotNull(), F.struct("turn", said.alias("said"))))
    return F.flatten(F.transform(F.array_sort(kept), lambda one: one["said"]))


def _rendered(message: Column) -> Column:
    opens, after_role, closes = TURN_FORMAT
    return F.concat(F.lit(opens), message["role"], F.lit(after_role), message["text"], F.lit(closes))


def _text(messages: str) -> Column:
    return F.array_join(F.transform(messages, _rendered), "")


def _mask(messages: str) -> Column:
    """Spans of the assistant's texts, found by a running length over the messages."""
    opens, after_role, _ = TURN_FORMAT
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, message: Column) -> Column:
        head = F.length(message["role"]) + len(opens) + len(after_role)
        whole = F.length(_rendered(message))
        span = F.struct((state["end"] + head).alias("start"), (whole - head).alias("length"))
        spans = F.when(message["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["end"] + whole).alias("end"), spans.alias("spans"))

    return F.aggregate(messages, nothing, add, lambda state: state["spans"])
