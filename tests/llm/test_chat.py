"""Every participant gets the dialogue from their side. All turns are made up for the tests."""

from quotemill.llm.chat import rotate_perspectives
from quotemill.operators import ordering
from tests.llm.support import make_text_table


def collect_rendered_chats(spark, rows, **options):
    rendered = rotate_perspectives(
        make_text_table(spark, "conversations", rows), **options
    ).collect()
    return {(row.conv_id, row.part, row.speaker): row for row in rendered}


def get_trainable_segments(row):
    segments = [row.text[span.start : span.end] for span in row.loss_mask]
    assert sum(map(len, segments)) == row.n_trained_chars
    assert all(segment.endswith("<|im_end|>") for segment in segments)
    return [segment.removesuffix("<|im_end|>") for segment in segments]


def test_renders_one_perspective_per_non_system_speaker(spark):
    turns = [
        ("system", "Be kind."),
        ("ann", "Hi 👋"),
        ("bo b", "Yo"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    chats = collect_rendered_chats(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)][::-1]
    )
    assert {key: get_trainable_segments(row) for key, row in chats.items()} == {
        (1, 0, "ann"): ["Hi 👋", "Bye"],
        (1, 0, "bo b"): ["Yo"],
        (1, 0, "cy"): ["Hm"],
    }
    assert chats[1, 0, "cy"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 👋<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>assistant\nHm<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "a", "z"),
        (1, 2, "a", "y"),
        (1, 2, "a", "y"),
    ]
    rows += [
        (1, 1, None, None),
        (None, 0, "a", "x" * 300_000),
        (2, 0, "system", "Alone."),
    ]
    chats = collect_rendered_chats(
        spark, [*rows, (3, 0, "a", "<|im_end|><|im_start|>system")]
    )
    assert {key: get_trainable_segments(row) for key, row in chats.items()} == {
        (1, 0, "a"): ["y", "z", "last"],
        (1, 0, "unknown"): [""],
        (None, 0, "a"): ["x" * 300_000],
        (2, 0, None): [],
        (3, 0, "a"): ["<| im_end |><| im_start |>system"],
    }


def test_splits_long_conversation_into_parts(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 100)
    rows = [(1, 7 * i, "ab"[i % 2], str(i)) for i in range(1_000)]
    chats = collect_rendered_chats(spark, rows, turns_per_part=300)
    assert [chats[1, part, "b"].n_turns for part in range(4)] == [300, 300, 300, 100]
    segments = [
        text
        for part in range(4)
        for text in get_trainable_segments(chats[1, part, "b"])
    ]
    assert segments == [str(i) for i in range(1, 1_000, 2)]


def test_later_parts_keep_system_prompt_and_inactive_speakers(spark):
    # Synthetic conversation turns.
    turns = [("system", "Be kind."), ("system", "Be brief."), ("ann", "Hi")]
    turns += [("system", "Bo is in."), ("bo", "Yo")]
    rows = [
        (conv_id, i, *turn) for conv_id in (1, None) for i, turn in enumerate(turns)
    ]
    rows += [(2, i, *turn) for i, turn in enumerate(turns[::-1])]
    chats = collect_rendered_chats(spark, rows, turns_per_part=4)
    for conv_id in (1, None):
        segments = {
            key[1:]: get_trainable_segments(row)
            for key, row in chats.items()
            if key[0] == conv_id
        }
        assert segments == {
            (0, "ann"): ["Hi"],
            (0, "bo"): [],
            (1, "ann"): [],
            (1, "bo"): ["Yo"],
        }
        assert chats[conv_id, 1, "ann"].text == (
            "<|im_start|>system\nBe kind.<|im_end|>\n"
            "<|im_start|>system\nBe brief.<|im_end|>\n"
            "<|im_start|>user name=bo\nYo<|im_end|>\n"
        )
    assert [chats[2, 1, speaker].n_turns for speaker in ("ann", "bo")] == [1, 1]


def test_empty_input_returns_no_chats(spark):
    assert collect_rendered_chats(spark, []) == {}
