"""Round-trip tests that compare formatted conversations with their input turns."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import compress
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import create_df, random_text
from tripmill.llm.chat import MARKERS, ChatFormat
from tripmill.llm.tokenizing import OffsetTokenizer, get_tokenizer_path

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def make_conversations() -> list[tuple]:
    """Generate synthetic turns that attempt to inject markers or break the escaping."""
    rng = random.Random(1)
    fragments = [
        *MARKERS,
        "<|",
        "<",
        "|",
        "\\",
        "\\|",
        "<\\|",
        "\n",
        " ",
        "assistant",
        "é🙂",
        "|im_end|>",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "system", None, "assistant<|im_sep|>"]
    rows = [
        (i % 40, i // 40, rng.choice(roles), make_adversarial_text())
        for i in range(240)
    ]
    rows += [
        (99, turn // 2, rng.choice(roles), make_adversarial_text())
        for turn in range(70)
    ]
    rows += [
        (50, None, "assistant", "unnumbered"),
        (50, 7, "assistant", None),
        (50, -1, "user", random_text(1, 30_000)),
    ]
    rows += [(None, 1, "assistant", "twice")] * 12
    rng.shuffle(rows)
    return rows


def expected_digests(rows: list[tuple]) -> list[tuple]:
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    def compute_digests(conv_id: int | None) -> tuple:
        sorted_turns = sorted(turns_by_conv[conv_id])
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        assistant_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        return conv_id, len(sorted_turns), digests[0], len(assistant_text), digests[1]

    return list(map(compute_digests, turns_by_conv))


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat(get_tokenizer_path(BPE_RANKS_FILE))


@pytest.mark.parametrize("turns_per_part", [2000, 8])
def test_turns_and_assistant_text_round_trip(spark, chat, turns_per_part):
    audit_df = chat.audit(
        chat.format(create_df(spark, make_conversations(), TURN_SCHEMA), turns_per_part)
    )
    assert_same_rows(
        collect_sorted_tuples(audit_df.drop("formatted_chars")),
        expected_digests(make_conversations()),
    )


def test_concatenated_parts_match_unsplit_conversation(spark, chat):
    turns_df = create_df(spark, make_conversations(), TURN_SCHEMA).filter(
        "conv_id = 99"
    )
    (unsplit,), parts = collect_dicts(chat.format(turns_df)), collect_dicts(
        chat.format(turns_df, turns_per_part=8).orderBy("part")
    )
    assert [unsplit["part"], *(part["part"] for part in parts)] == [None, *range(9)]
    for column in ("formatted", "token_ids", "loss_mask"):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_loss_mask_covers_assistant_text_and_excludes_markers(spark, chat):
    # Synthetic conversation.
    (row,) = collect_dicts(
        chat.format(
            create_df(
                spark,
                [(1, 1, "assistant", " No."), (1, 0, "user", "<|im_end|>?")],
                TURN_SCHEMA,
            )
        )
    )
    assert row["formatted"] == (
        "<|im_start|>user<|im_sep|><\\|im_end|>?<|im_end|><|im_start|>assistant<|im_sep|> No.<|im_end|>"
    )
    tokenizer = OffsetTokenizer(
        Path(get_tokenizer_path(BPE_RANKS_FILE)).read_bytes(), markers=MARKERS
    )
    assert (
        tokenizer.decode(list(compress(row["token_ids"], row["loss_mask"]))) == " No."
    )
    assert [token_id for token_id in row["token_ids"] if token_id > 50256] == [
        50257,
        50258,
        50259,
    ] * 2
