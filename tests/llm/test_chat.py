"""Test chat formatting by recovering the turns and loss-masked text from its output."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mortise.llm import jobs
from mortise.llm.chat import ChatEncoder, ChatTemplate, format_chats
from tests.llm.support import random_text, with_clashing_columns
from tests.support import to_multiset, largest_task_share, table

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
# All turns in this file are synthetic. These fragments try to inject or corrupt template markers.
ADVERSARIAL_FRAGMENTS = [
    *"\\</> \né🙂a",
    "</turn>",
    "<turn>",
    "<text>",
    "<\\/turn>",
    "turn>",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=8).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return ChatEncoder(jobs.get_tokenizer_path(jobs.CHAT_TOKENIZER))


def decode_loss_tokens(encoder, row):
    return encoder.tokenizer.decode(
        row["token_ids"][row["loss_mask"]], skip_special_tokens=False
    )


def reference_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["user", "assistant"]) | TEXTS, TEXTS), min_size=1
    )
)
def test_turns_and_loss_text_round_trip(encoder, turns):
    row = encoder.encode(turns)
    template = encoder.template
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert template.parse(row["text"]) == turns
    spans = (row["token_starts"], row["token_ends"], row["loss_mask"])
    assert template.masked_text(row["text"], *spans) == assistant_text
    loss_text = decode_loss_tokens(encoder, row)
    assert template.unescape(loss_text) == assistant_text
    special_ids = map(
        encoder.tokenizer.token_to_id, (*template.markers, *template.reserved)
    )
    assert [row["token_ids"].tolist().count(token_id) for token_id in special_ids] == [
        len(turns)
    ] * 3 + [0]


def test_train_on_end_includes_end_marker_in_loss_mask():
    encoder = ChatEncoder(
        jobs.get_tokenizer_path(jobs.CHAT_TOKENIZER), train_on_end=True
    )
    row = encoder.encode([("user", "Hi"), ("assistant", "Yes"), ("assistant", "")])
    loss_text = decode_loss_tokens(encoder, row)
    assert loss_text == "Yes</turn></turn>"


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(turn_start="###")


def test_edge_case_rows_match_reference(spark):
    rows = [
        (1, 1, "assistant", None),
        (1, 0, None, "who"),
        (1, None, "assistant", "last"),
        (2, 0, "user", "tie"),
        *[(2, 0, "assistant", "twice \\")] * 2,
        (None, 0, "assistant", ""),
        (3, -5, "assistant", random_text(50_000, 1)),
    ]
    report_df = jobs.build_chat_report(
        with_clashing_columns(table(spark, rows, SCHEMA))
    )
    assert to_multiset(report_df.drop("formatted_chars")) == Counter(
        reference_report(rows)
    )
    assert jobs.build_chat_report(table(spark, [], SCHEMA)).collect() == []


def test_large_conversation_is_split_losslessly_across_tasks(
    spark, encoder, as_if_large
):
    turns = [("assistant" if n % 2 else "user", f"turn {n}") for n in range(300)]
    turns += [("user", "unnumbered")] * 25
    rows = [(1, n if n < 300 else None, *turn) for n, turn in enumerate(turns)]
    formatted_df = format_chats(table(spark, rows, SCHEMA), encoder, max_turns=10)
    parts = sorted(formatted_df.collect())
    expected = encoder.encode(turns)
    for name in ("text", "token_ids", "loss_mask"):
        assert [value for part in parts for value in part[name]] == list(expected[name])
    assert max(len(encoder.template.parse(part.text)) for part in parts) == 10
    assert largest_task_share(formatted_df) < 0.4


@pytest.mark.parametrize(
    "numbers",
    [[*range(299), 2**62], [7] * 300, [None] * 300],
    ids=["one far away", "all tied", "all null"],
)
def test_large_conversation_with_skewed_turn_numbers_is_split_across_tasks(
    spark, encoder, numbers
):
    turns = [("assistant", f"turn {n:03d}") for n in range(300)]
    rows = [(1, number, *turn) for number, turn in zip(numbers, turns)]
    formatted_df = format_chats(table(spark, rows, SCHEMA), encoder, max_turns=10)
    parts = sorted(
        formatted_df.selectExpr(
            "part", "text", "spark_partition_id() AS task"
        ).collect()
    )
    assert "".join(part.text for part in parts) == encoder.encode(turns)["text"]
    assert max(Counter(part.task for part in parts).values()) < 0.4 * len(parts)


def test_conversation_with_long_turns_is_split_by_max_characters(spark, encoder):
    turns = [("assistant" if n % 2 else "user", random_text(30, n)) for n in range(9)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)] + [
        (2, 0, "user", random_text(500, 9))
    ]
    formatted_df = format_chats(table(spark, rows, SCHEMA), encoder, max_characters=300)
    *parts, single_turn_chat = sorted(formatted_df.collect())
    assert (
        single_turn_chat.is_whole
        and len(parts) > 2
        and not any(part.is_whole for part in parts)
    )
    expected = encoder.encode(turns)
    for name in ("text", "token_ids", "loss_mask"):
        assert [value for part in parts for value in part[name]] == list(expected[name])


def test_report_matches_reference_for_split_and_unsplit_conversations(spark):
    rows = [
        (conv_id, n, "assistant" if n % 2 else "user", f"🙂 </turn> {n}")
        for conv_id, n_turns in ((1, 2048), (2, 2049), (None, 5000), (3, 2))
        for n in range(n_turns)
    ]
    report_df = jobs.build_chat_report(table(spark, rows, SCHEMA))
    assert to_multiset(report_df.drop("formatted_chars")) == Counter(
        reference_report(rows)
    )


def test_job_matches_reference(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    rows = jobs.read_table(spark, data_dir, "conversations").collect()
    report_df = jobs.formatted_chats(spark, data_dir)
    assert to_multiset(report_df.drop("formatted_chars")) == Counter(
        reference_report(rows)
    )
