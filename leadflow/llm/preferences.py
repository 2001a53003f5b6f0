"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations share from the start are rendered once, as the
prompt. What follows is rendered for each side as its completion, with the spans
of characters a model is trained on: the assistant's own words, never the marks
around them or the user's turns.

A turn whose role or text differs ends the prompt. A null text renders as an empty
one, a null role as "user"; a null conversation has no turns. Text that looks like
a turn mark is escaped, so it can't open a turn. Where one conversation continues
the other, the shorter one's completion is empty; ``differs`` tells pairs with
equal conversations, which state no preference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row for each conv_id with its different turns in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.select("conv_id", turn.alias("row"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_set("row")).alias("rows"))
        .select("conv_id", F.transform("rows", lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text"))).alias("turns"))
    )


def _clean(turns: Column) -> Column:
    """Turns without nulls, with escaped marks."""
    clean = F.transform(
        turns,
        lambda turn: F.struct(
            F.coalesce(turn["role"], F.lit("user")).alias("role"),
            F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("<\\|")).alias("text"),
        ),
    )
    return F.coalesce(clean, F.lit([]).cast(TURNS))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda turn: F.concat(_opening(turn), turn["text"], F.lit("<|end|>\n"))), "")


def _trained_spans(turns: Column) -> Column:
    """(start, end) in the rendered turns of each assistant text and its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(seen: Column, turn: Column) -> Column:
        begin = seen["at"] + F.char_length(_opening(turn))
        end = begin + F.char_length(turn["text"]) + len("<|end|>")
        own = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(seen["spans"], own)).otherwise(seen["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda seen: seen["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Add prompt, completions and their trained spans to pairs.

    ``pairs`` has the columns ``chosen`` and ``rejected``, arrays of (role, text);
    its other columns are kept.
    """
    kept = [name for name in pairs.columns if name not in ("chosen", "rejected")]
    sides = pairs.select(F.struct(*kept).alias("kept"), _clean(F.col("chosen")).alias("c"), _clean(F.col("rejected")).alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    first_other = F.expr("get(filter(sequence(0, least(size(c), size(r))), i -> NOT (get(c, i) <=> get(r, i))), 0)")
    shared = sides.withColumn("shared", F.coalesce(first_other, shorter))
    rest = lambda side: F.slice(side, F.col("shared") + 1, F.size(side) + 1)
    split = shared.select(
        "kept", F.slice("c", 1, F.col("shared")).alias("prompt"), rest("c").alias("c"), rest("r").alias("r"), F.col("shared").alias("n")
    )
    return split.select(
        "kept.*",
        F.col("n").alias("prompt_turns"),
        _render(F.col("prompt")).alias("prompt"),
        _render(F.col("c")).alias("chosen"),
        _trained_spans(F.col("c")).alias("chosen_spans"),
        _render(F.col("r")).alias("rejected"),
        _trained_spans(F.col("r")).alias("rejected_spans"),
        ((F.size("c") > 0) | (F.size("r") > 0)).alias("differs"),
    )
