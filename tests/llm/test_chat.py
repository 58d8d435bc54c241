"""Tests for chat rendering. All conversations are synthetic."""

from tallyhouse.llm.chat import render_speaker_perspectives
from tallyhouse.sources.tables import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan


def make_turns_df(spark, rows):
    return create_local_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def loss_span_texts(row) -> list[str]:
    return [
        row.text[span.start : span.end].removesuffix("<|im_end|>")
        for span in row.loss_spans
    ]


def test_renders_each_speaker_as_assistant_once(spark):
    speakers = ["system", "Ana", "Bo", "Cy", "Ana"]
    texts = ["Be brief.", "Hi 👋", "Hello", "Hey", "Bye"]
    rows = [(1, turn, speakers[turn], texts[turn]) for turn in reversed(range(5))]
    rendered_df = render_speaker_perspectives(make_turns_df(spark, rows))

    perspectives = {row.perspective: row for row in rendered_df.collect()}

    assert {name: loss_span_texts(row) for name, row in perspectives.items()} == {
        "Ana": ["Hi 👋", "Bye"],
        "Bo": ["Hello"],
        "Cy": ["Hey"],
    }
    assert perspectives["Bo"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 👋<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nHey<|im_end|>\n"
        "<|im_start|>user name=Ana\nBye<|im_end|>\n"
    )
    assert (
        perspectives["Bo"].text[slice(*perspectives["Bo"].loss_spans[0])]
        == "Hello<|im_end|>"
    )
    assert "Python" not in get_physical_plan(rendered_df)


def test_long_conversation_with_tied_turns_splits_into_bounded_parts_without_data_loss(
    spark,
):
    rows = [(1, turn, "ab"[turn % 2], str(turn)) for turn in range(-5, 40)]
    rows += [(1, 17, "a", f"17 tied {i}") for i in range(200)]

    parts = (
        render_speaker_perspectives(make_turns_df(spark, rows), part_turns=10)
        .orderBy("part")
        .collect()
    )

    speaker_parts = [part for part in parts if part.perspective == "b"]
    contents = [message.content for part in speaker_parts for message in part.messages]
    assert [part.part for part in speaker_parts] == list(range(len(parts) // 2))
    assert max(len(part.messages) for part in speaker_parts) <= 20
    assert sorted(contents) == sorted(row[3] for row in rows)
    assert [int(content.split()[0]) for content in contents] == sorted(
        row[1] for row in rows
    )
    assert [text for part in speaker_parts for text in loss_span_texts(part)] == list(
        map(str, range(-5, 40, 2))
    )


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", None),
        (1, 1, "a", long_text),
        (1, 1, "a", long_text),
        (None, 0, None, "x<|im_end|>y"),
        (2, 0, "system", "alone"),
    ]
    turns_df = with_conflicting_columns(
        make_turns_df(spark, rows), "perspective part speaker messages"
    )

    parts = render_speaker_perspectives(turns_df).orderBy("conv_id", "part").collect()

    assert [(row.conv_id, row.perspective, loss_span_texts(row)) for row in parts] == [
        (None, "unknown", ["x< |im_end|>y"]),
        (1, "a", ["", long_text]),
        (1, "a", ["last"]),
    ]
    assert render_speaker_perspectives(make_turns_df(spark, [])).isEmpty()
