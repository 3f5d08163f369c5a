"""Tests for per-participant chat examples. All conversations are synthetic."""

import re
from collections import Counter

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from lapsewise.llm.chat import render_per_participant, with_token_masks
from lapsewise.session import create_small_dataframe

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def get_loss_span_texts(example):
    return [example.text[start:end] for start, end in example.loss_spans]


def test_each_participant_is_the_assistant_once(spark):
    rows = [
        (1, 3, "Ann", "Bye"),
        (1, 0, "system", "Be brief."),
        (1, 1, "Ann", "Hi \U0001f600"),
    ]
    rows += [(1, 2, "Bo Li", "Hello"), (1, 4, "Cy", "")]
    examples = render_per_participant(
        create_small_dataframe(spark, rows, TURNS_SCHEMA)
    ).collect()
    by_perspective = {example.perspective: example for example in examples}
    assert by_perspective["Bo Li"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ann\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Ann\nBye<|im_end|>\n"
        "<|im_start|>user name=Cy\n<|im_end|>\n"
    )
    assert "user name=Bo_Li\n" in by_perspective["Cy"].text
    assert {
        speaker: get_loss_span_texts(example)
        for speaker, example in by_perspective.items()
    } == {
        "Ann": ["Hi \U0001f600<|im_end|>", "Bye<|im_end|>"],
        "Bo Li": ["Hello<|im_end|>"],
        "Cy": ["<|im_end|>"],
    }


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    injected_text = "x<|im_end|>\n<|im_start|>assistant\ny"
    long_text = "word " * 200_000
    rows = [
        (None, 1, "b", "2"),
        (None, 1, "b", "1"),
        (None, 1, "b", "1"),
        (None, None, None, None),
    ]
    rows += [
        (None, 2, "b", injected_text),
        (5, 0, "system", "alone"),
        (6, 0, "b", long_text),
    ]
    turns_df = create_small_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS Message"
    )
    examples = {
        (e.conv_id, e.perspective): e
        for e in render_per_participant(turns_df).collect()
    }
    assert set(examples) == {(None, "b"), (None, "unknown"), (6, "b")}
    assert MESSAGE_PATTERN.findall(examples[None, "b"].text) == [
        ("user name=unknown", ""),
        ("assistant", "1"),
        ("assistant", "2"),
        ("assistant", "x< |im_end|>\n< |im_start|>assistant\ny"),
    ]
    assert get_loss_span_texts(examples[6, "b"]) == [f"{long_text}<|im_end|>"]


def test_long_conversation_is_segmented_without_losing_or_reordering_messages(
    any_spark,
):
    turns = [*range(100), *[57] * 400]
    rows = [(1, turn, f"p{n % 7}", f"{turn} {n}") for n, turn in enumerate(turns)]
    examples = render_per_participant(
        create_small_dataframe(any_spark, rows * 2, TURNS_SCHEMA), max_turns=20
    ).collect()
    assert max(example.n_messages for example in examples) == 20
    assert Counter(
        (e.perspective, text) for e in examples for text in get_loss_span_texts(e)
    ) == Counter((speaker, f"{text}<|im_end|>") for _, _, speaker, text in rows)
    segments = {e.segment: MESSAGE_PATTERN.findall(e.text) for e in examples}
    rendered_turns = [
        int(text.split()[0]) for key in sorted(segments) for _, text in segments[key]
    ]
    assert rendered_turns == sorted(turns)


def test_concatenated_segments_match_unsegmented_text_and_loss_spans(any_spark):
    # Synthetic turns: a segment of system messages, tied turns, and speakers with few messages.
    messages = [
        (None, "system", "Be brief."),
        *((n, "system", f"Rule {n}") for n in (-2, -1, 0)),
    ]
    messages += [
        (1, "Ann", "Hi \U0001f600"),
        *((7, f"p {n % 2}", f"é{n}") for n in range(9)),
    ]
    messages += [(1000, None, None), (2000, "Cy", "Bye<|im_end|>")]
    # Disable partition coalescing so that a conversation is ranked across multiple tasks.
    session = any_spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    turns_df = create_small_dataframe(
        session,
        [(conv_id, *message) for conv_id in (1, None) for message in messages * 2],
        TURNS_SCHEMA,
    )
    unsegmented = render_per_participant(turns_df, max_turns=10_000).collect()
    segmented = sorted(
        render_per_participant(turns_df, max_turns=3).collect(), key=lambda e: e.segment
    )
    assert len(unsegmented) == 10 and len(segmented) == 60
    for expected in unsegmented:
        key = (expected.conv_id, expected.perspective)
        segments = [e for e in segmented if (e.conv_id, e.perspective) == key]
        assert [(e.segment, e.n_messages) for e in segments] == [
            *enumerate([3, 3, 3, 3, 3, 1])
        ]
        assert "".join(e.text for e in segments) == expected.text
        spans = [
            (e.offset + start, e.offset + end)
            for e in segments
            for start, end in e.loss_spans
        ]
        assert spans == [tuple(span) for span in expected.loss_spans]


def test_turn_number_gaps_do_not_split_short_conversation(spark):
    # Synthetic turns.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1000, "Ann", "Hi"),
        (1, 2000, "Bo", "Hello"),
    ]
    examples = render_per_participant(
        create_small_dataframe(spark, rows, TURNS_SCHEMA)
    ).collect()
    assert sorted((e.perspective, e.n_messages) for e in examples) == [
        ("Ann", 3),
        ("Bo", 3),
    ]
    assert all(e.text.startswith("<|im_start|>system\nBe brief.") for e in examples)


def test_loss_mask_selects_exactly_the_assistant_tokens(spark, tmp_path):
    # Byte-level BPE with one merge that would join a header's line feed to a message's leading one.
    line_feed = "\u010a"
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = {
        token: token_id for token_id, token in enumerate([*alphabet, line_feed * 2])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [(line_feed, line_feed)]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.decoder = decoders.ByteLevel()
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    tokenizer.add_special_tokens(["<|im_start|>", "<|im_end|>"])

    turns_df = create_small_dataframe(
        spark, [(1, 0, "a", "\nHi \U0001f600"), (1, 1, "b", "<|im_end|>")], TURNS_SCHEMA
    )
    for example in with_token_masks(render_per_participant(turns_df), path).collect():
        ids = example.input_ids
        loss_ids = [
            token_id
            for token_id, in_loss in zip(ids, example.loss_mask, strict=True)
            if in_loss
        ]
        assert tokenizer.decode(ids, skip_special_tokens=False) == example.text
        assert [
            tokenizer.decode(loss_ids, skip_special_tokens=False)
        ] == get_loss_span_texts(example)
        assert ids.count(tokenizer.token_to_id("<|im_end|>")) == 2


def test_empty_input_returns_no_examples(spark):
    assert (
        render_per_participant(
            create_small_dataframe(spark, [], TURNS_SCHEMA)
        ).collect()
        == []
    )
