"""Test chat formatting with templates treated as black boxes. All conversations are synthetic."""

import re
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cropweave.llm import queries
from cropweave.llm.chat import (
    CHATML,
    Template,
    Turn,
    format_conversations,
    locate_turns,
    parse_chatml,
    unescape_chatml,
)
from cropweave.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, run_sql

ADVERSARIAL_FRAGMENTS = [
    *"<|\\> ",
    "<|im_end|>",
    "<|im_start|>",
    "\n",
    "%0A",
    "\ufdd0\ufdd1",
    "é😀",
]
adversarial_text = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map(
    "".join
)
DIALOGUE = [
    Turn("user", " hi "),
    Turn("assistant", "<think>hm</think>hello"),
    Turn("user", "hi"),
    Turn("assistant", "<think>so</think>bye"),
]


def make_unescaped_template(render):
    return Template(render, escape=lambda turn: turn)


def get_span_texts(sample):
    return [sample.formatted[span.text_start : span.text_stop] for span in sample.spans]


def make_turns_df(spark, rows):
    return create_small_df(spark, rows, queries.TABLE_SCHEMAS["conversations"])


@given(
    st.lists(
        st.builds(Turn, adversarial_text, adversarial_text), min_size=1, max_size=5
    )
)
def test_adversarial_text_cannot_inject_or_hide_turns(turns):
    (sample,) = locate_turns(turns, CHATML)
    assert parse_chatml(sample.formatted) == turns and not sample.is_rewritten
    assert list(map(unescape_chatml, get_span_texts(sample))) == [
        turn.text for turn in turns
    ]
    rendered_turns = [sample.formatted[span.start : span.stop] for span in sample.spans]
    assert list(map(parse_chatml, rendered_turns)) == [[turn] for turn in turns]


def test_bos_eos_tokens_and_trimming_do_not_count_as_rewrites():
    def render(turns):
        return (
            "<s>"
            + "".join(f"[{role}] {text.strip()}\n" for role, text in turns)
            + "</s>"
        )

    (sample,) = locate_turns(DIALOGUE, make_unescaped_template(render))
    assert get_span_texts(sample) == [turn.text.strip() for turn in DIALOGUE]
    assert (
        sample.formatted[sample.spans[2].start : sample.spans[2].stop] == "[user] hi\n"
    )


def test_template_dropping_earlier_reasoning_yields_one_sample_per_response():
    def render(turns):
        *history, last = (f"{role}: {text}\n" for role, text in turns)
        return re.sub("<think>.*</think>", "", "".join(history)) + last

    first, second = locate_turns(DIALOGUE, make_unescaped_template(render))
    assert (first.is_rewritten, second.is_rewritten) == (True, False)
    assert (first.formatted, second.formatted) == (
        render(DIALOGUE[:2]),
        render(DIALOGUE),
    )
    assert get_span_texts(first) + get_span_texts(second) == [
        turn.text for turn in DIALOGUE
    ]


def test_omitted_turns_have_empty_spans_and_text_dependent_markers_raise():
    assistant_only = make_unescaped_template(
        lambda turns: "".join(t.text for t in turns if t.role == "assistant")
    )
    (sample,) = locate_turns(DIALOGUE, assistant_only)
    assert get_span_texts(sample) == ["", DIALOGUE[1].text, "", DIALOGUE[3].text]
    length_prefixed = make_unescaped_template(
        lambda turns: "".join(f"{len(text)}:{text}" for _, text in turns)
    )
    with pytest.raises(ValueError, match="depend on the text"):
        list(locate_turns(DIALOGUE, length_prefixed))


def test_orders_edge_case_rows_and_splits_long_conversations(spark):
    edge_case_rows = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, None, None, None),
        (1, 1, "user", "a"),
    ]
    long_conversation = [
        (None, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "y" * 10**6])
    ]
    turns = make_turns_df(spark, edge_case_rows + long_conversation).selectExpr(
        "*", "7 AS part", "7 AS formatted"
    )
    samples = format_conversations(turns, turns_per_part=3).orderBy(
        "conv_id", "part", "sample_no"
    )
    rows = samples.collect()
    assert [row[:3] for row in rows] == [
        *((None, n, 0) for n in range(4)),
        (1, 0, 0),
        (1, 0, 1),
    ]
    assert [turn for row in rows for turn in parse_chatml(row.formatted)] == [
        *(("assistant", text or "") for *_, text in long_conversation),
        *[("", ""), ("user", "a"), ("user", "a"), ("user", "b")],
    ]
    assert all(
        span.has_loss == (row.conv_id is None) for row in rows for span in row.turns
    )
    assert queries.chat_digests(make_turns_df(spark, [])).isEmpty()


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = run_sql(sample_dir, "FROM conversations ORDER BY conv_id, turn")
    expected = []
    for conv_id, group in groupby(rows, lambda row: row["conv_id"]):
        turns = [(row["role"], row["text"]) for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append((conv_id, len(turns), full_digest, len(loss_text), loss_digest))
    actual = queries.chat_digests(
        queries.read_corpus_table(spark, sample_dir, "conversations")
    )
    assert sorted(row[:5] for row in actual.collect()) == expected
