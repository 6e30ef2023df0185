"""Build training examples from multi-party dialogues, one from each speaker's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    floor,
    get,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quotemill.operators.ordering import SkewAwareWindow
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import checkpoint_to_parquet

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", turns_per_part: int = 512
) -> DataFrame:
    """Render each dialogue as ChatML once per participant, with that speaker as the assistant.

    ``turns_df`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    Other participants become named users. ``system`` turns keep their role and are never rendered
    as the assistant. The output columns are ``conv_id``, ``part``, ``speaker``, ``n_turns``,
    ``text``, ``loss_mask`` and ``n_trained_chars``. The loss mask lists the spans of the
    assistant's messages, including end tokens, as zero-based, end-exclusive code point offsets.

    Dialogues longer than ``turns_per_part`` turns are split into parts, which bounds row size
    without dropping turns. Each part is rendered for every participant in the dialogue, with an
    empty mask for those who have no turns in it. Later parts repeat the first part's leading system
    turns, which count towards ``n_turns`` but are excluded from the loss. A system-only dialogue is
    rendered once, with a null speaker and an empty mask.

    Duplicate rows are dropped. Turns are ordered by ``turn`` (nulls last), speaker and text. Null
    text becomes an empty string, a null or blank speaker becomes ``unknown``, and turns with a null
    ``conv_id`` form one dialogue. Special tokens in text and names are escaped to prevent turn
    injection.
    """
    if turns_per_part < 1:
        raise ValueError("a part needs at least one turn")
    speaker_name = col(speaker_col).cast("string")
    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        when(speaker_name.rlike(r"\S"), speaker_name)
        .otherwise(UNKNOWN_SPEAKER)
        .alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    speakers_df = _get_long_dialogue_speakers(cleaned_df, turns_per_part)
    parts_df = salted_join(
        _split_dialogues(cleaned_df, turns_per_part), speakers_df, "dialogue", "left"
    )

    participants = when(col("speaker").isNull(), _participants()).otherwise(
        array("speaker")
    )
    turns_with_prompt = when(col("part") > 0, concat("opening", "turns"))
    perspectives_df = parts_df.select(
        "conv_id",
        "part",
        coalesce(turns_with_prompt, "turns").alias("turns"),
        explode_outer(participants).alias("speaker"),
    )
    rendered_df = perspectives_df.withColumn(
        "turns", transform("turns", _render_turn_for_speaker)
    )
    return rendered_df.select(
        "conv_id",
        "part",
        "speaker",
        size("turns").alias("n_turns"),
        array_join(transform("turns", _concat_turn), "").alias("text"),
        _loss_mask(col("turns")).alias("loss_mask"),
    ).withColumn(
        "n_trained_chars",
        aggregate(
            "loss_mask", lit(0), lambda acc, span: acc + span["end"] - span["start"]
        ),
    )


def _dialogue_join_key() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return struct("conv_id").alias("dialogue")


def _participants() -> Column:
    return array_remove(array_distinct("turns.speaker"), SYSTEM)


def _split_dialogues(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    numbered_df = SkewAwareWindow(turns_df, ["conv_id"]).scan(
        turns_df,
        [asc_nulls_last("turn"), "speaker", "text"],
        totals={"place": lit(1)},
        distinct=True,
    )
    part_index = floor((col("place") - 1) / turns_per_part).alias("part")
    turn_struct = struct(
        "place", "speaker", _escape_special_tokens(col("text")).alias("text")
    )
    parts_df = numbered_df.groupBy("conv_id", part_index).agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )
    return parts_df.select("*", _dialogue_join_key())


def _get_long_dialogue_speakers(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the speakers and system prompt (``opening``) of each dialogue that may be split."""
    keyed_df = turns_df.select("*", _dialogue_join_key())
    long_keys_df = checkpoint_to_parquet(
        keyed_df.groupBy("dialogue").count().filter(col("count") > turns_per_part)
    )
    long_turns_df = salted_join(keyed_df, long_keys_df, "dialogue", "left_semi").drop(
        "dialogue"
    )
    parts_df = _split_dialogues(long_turns_df, turns_per_part)

    non_system_turns = F.filter("turns", lambda turn: turn["speaker"] != SYSTEM)
    n_leading = coalesce(get(non_system_turns, 0)["place"] - 1, size("turns")).cast(
        "int"
    )
    prompts_df = parts_df.filter(col("part") == 0).select(
        "dialogue", F.slice("turns", 1, n_leading).alias("opening")
    )
    speakers_df = long_turns_df.filter(col("speaker") != SYSTEM).select(
        _dialogue_join_key(), "speaker"
    )
    return checkpoint_to_parquet(
        salted_join(
            speakers_df.distinct(), checkpoint_to_parquet(prompts_df), "dialogue"
        )
    )


def _escape_special_tokens(text: Column) -> Column:
    return regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _render_turn_for_speaker(turn: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(col("speaker"))
    speaker_name = regexp_replace(
        _escape_special_tokens(turn["speaker"]), r"(?U)\s", "_"
    )
    role = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), speaker_name))
    )
    return struct(
        concat(lit(TURN_START), role, lit("\n")).alias("head"),
        concat(turn["text"], lit(TURN_END)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _concat_turn(turn: Column) -> Column:
    return concat(turn["head"], turn["body"], lit("\n"))


def _loss_mask(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["offset"] + length(turn["head"])
        end = start + length(turn["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn["is_own"], array_append(acc["spans"], span))
        return struct(
            (end + 1).alias("offset"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_value = struct(lit(0).alias("offset"), empty_spans.alias("spans"))
    return aggregate(turns, initial_value, accumulate_spans, lambda acc: acc["spans"])
