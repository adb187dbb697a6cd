"""Test token file round trips against encoding each text individually."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import create_df, edge_case_documents, random_text
from tripmill.llm.bit_packing import pack, unpack
from tripmill.llm.token_files import TokenFiles, read_ids, write_token_files
from tripmill.llm.tokenizing import TextEncoder, WordEncoder, get_tokenizer_path
from tripmill.session import changed_settings

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def make_corpus() -> list[tuple]:
    """Build a corpus with enough text under adjacent IDs for a shard to contain multiple blocks."""
    return [
        *((i * 7 % 101, random_text(i, i)) for i in range(101)),
        *[(200, "ab " * 150_000)] * 3,
        *edge_case_documents(),
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_uses_exact_bit_width(bits):
    rng = random.Random(bits)
    for count in (0, 1, 7, 8, 9, 100):
        numbers = [2**bits - 1, *(rng.getrandbits(bits) for _ in range(count))][:count]
        packed = pack(np.array(numbers, np.uint32), bits)
        concatenated_bits = sum(number << i * bits for i, number in enumerate(numbers))
        assert packed == concatenated_bits.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(packed, bits, count).tolist() == numbers


def test_rejects_overflowing_values_and_truncated_data():
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)
    with pytest.raises(ValueError, match="cannot hold"):
        unpack(b"\0", 3, 3)


@pytest.mark.parametrize(
    "name, by_word, end_id, bits",
    [(WORD_BPE, True, 1, 16), (BYTE_BPE, False, 70_000, 17)],
)
def test_documents_round_trip_in_order_with_random_access(
    spark, tmp_path, name, by_word, end_id, bits
):
    def write() -> None:
        write_token_files(
            create_df(spark, make_corpus()),
            str(tmp_path),
            get_tokenizer_path(name),
            end_id,
            by_word,
        )

    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write()
    files = TokenFiles(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rows = collect_dicts(files.read().orderBy("start"))
    encoded_docs = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for i, text in make_corpus()
    ]
    assert_same_rows(
        [(row["doc_id"], row["n_tokens"], row["ids"]) for row in rows],
        [
            (doc_id, len(token_ids), np.array(token_ids, "<u4").tobytes())
            for doc_id, token_ids in encoded_docs
        ],
    )
    assert [row["doc_id"] for row in rows] == [
        *sorted(i for i, _ in encoded_docs if i is not None),
        None,
        None,
    ]
    assert [row["start"] for row in rows] == np.cumsum(
        [0, *(row["n_tokens"] for row in rows[:-1])]
    ).tolist()

    block_count = files.index.select("shard", "block_offset").distinct().count()
    shards = list(tmp_path.glob("shard-*"))
    padding = (
        sum(shard.stat().st_size for shard in shards)
        - sum(len(token_ids) for _, token_ids in encoded_docs) * bits / 8
    )
    assert (
        files.bits == bits
        and 1 < len(shards) < block_count
        and 0 <= padding < block_count
    )

    index_subset_df = files.index.filter("doc_id IN (50, 52)")
    assert collect_dicts(files.read(index_subset_df).orderBy("start")) == [
        row for row in rows if row["doc_id"] in (50, 52)
    ]
    entry = index_subset_df.filter("doc_id = 52").first()
    token_slice = read_ids(
        str(tmp_path), bits, entry.shard, entry.block_offset, entry.in_block + 3, 11
    )
    assert token_slice.tolist() == dict(encoded_docs)[52][3:14]
    with pytest.raises(FileExistsError):
        write()


def test_word_encoder_matches_text_encoder(monkeypatch):
    monkeypatch.setattr(WordEncoder, "REMEMBERED_WORDS", 50)
    tokenizer_json = Path(get_tokenizer_path(WORD_BPE)).read_text("utf-8")
    rng = random.Random(1)
    fragments = [*" \t\n\x0b\x0c\r\0\x1c\x85  éΣσİ漢🙂'sT1.!", "<|endoftext|>", "'ll"]
    word_encoder = WordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    for _ in range(200):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))).encode()
            for _ in range(3)
        ]
        assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_merge_only_fast_path_matches_text_encoder_for_simple_words(monkeypatch):
    tokenizer_json = Path(get_tokenizer_path(WORD_BPE)).read_text("utf-8")
    rng = random.Random(2)
    word_encoder = WordEncoder(tokenizer_json)
    text_encoder = TextEncoder(tokenizer_json)
    character_samples = [
        f"{c} a{c} {c}A, É{c}à.".encode() for c in map(chr, range(0x400))
    ]
    assert word_encoder.encode(character_samples) == text_encoder.encode(
        character_samples
    )

    letters = list(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
    punctuation = ["", "", ".", ",;:", '!?)"']
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(punctuation)
        for _ in range(3000)
    ]
    texts = [" ".join(rng.choices(words, k=count)).encode() for count in range(100)]
    monkeypatch.setattr(word_encoder, "_tokenizer", None)
    assert word_encoder.encode(texts) == text_encoder.encode(texts)


def test_word_encoder_falls_back_to_tokenizer_for_other_pipelines():
    cased_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE))
    cased_tokenizer.normalizer = None
    texts = ["Élan, and MORE more.".encode()]
    assert WordEncoder(cased_tokenizer.to_str()).encode(texts) == TextEncoder(
        cased_tokenizer.to_str()
    ).encode(texts)


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(Path(get_tokenizer_path(BYTE_BPE)).read_text("utf-8"))
