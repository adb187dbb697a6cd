"""Wrappers for using public tokenizers in Spark tasks. Tokenizer files are read on the driver and broadcast."""

import base64
import json
import math
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain, filterfalse
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tripmill.llm.batches import cache_per_worker

# Pre-tokenization pattern for GPT-2-style byte-level BPE.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine fails on about a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 2**19
_WORD_PROBE_TEXT = "It's  a Probe,\n\tof 12 (naïve) words.\r\n"

# Normalisation and pre-tokenization settings of CLIP-style tokenizers.
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_PIPELINE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _CLIP_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
    "post_processor": None,
}

# A plain word is a run of UTF-8-encoded Latin-1 letters with optional trailing punctuation.
_PUNCTUATION = b'.,;:!?)"'
_PLAIN_WORD = re.compile(rb"(?:[A-Za-z]|\xc3[^\x97\xb7])+[%b]*" % _PUNCTUATION)

# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    (
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES and byte != 0x20
        else byte
    )
    for byte in range(256)
]

# Placeholder for an uncached word. It cannot collide with real ids, as none ends in 0xFF.
_CACHE_MISS_SENTINEL = b"\xff" * 4


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class OffsetTokenizer:
    """Byte-level BPE tokenizer, loaded from a ranks file, that reports each token's character offsets.

    ``markers`` are special tokens: strings that each encode to a single id. Their ids start one above the
    first unused id, which these vocabularies reserve for the end-of-text token.
    """

    def __init__(
        self, ranks: bytes, pattern: str = BYTE_BPE_PATTERN, markers: Sequence[str] = ()
    ):
        vocab = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(markers, max(vocab.values()) + 2)
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=vocab,
            special_tokens=special_tokens,
        )
        self._token_bytes = np.zeros(self._encoding.n_vocab, np.int64)
        for token, token_id in (
            *vocab.items(),
            *(
                (marker.encode(), token_id)
                for marker, token_id in special_tokens.items()
            ),
        ):
            self._token_bytes[token_id] = len(token)

    @classmethod
    def in_tasks(
        cls, spark: SparkSession, path: str, pattern: str, markers: Sequence[str] = ()
    ) -> Callable[[], "OffsetTokenizer"]:
        return cache_per_worker(spark, cls, Path(path).read_bytes(), pattern, markers)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids with start and end offsets in code points, widened to cover any partial character."""
        chunk_ids = [
            self._encoding.encode_to_numpy(chunk, allowed_special="all")
            for chunk in _split_long_whitespace_runs(text)
        ]
        ids = np.concatenate(chunk_ids)
        byte_lengths = self._token_bytes[ids]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return ids, byte_ends - byte_lengths, byte_ends
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return (
            ids,
            cumulative_chars[byte_ends - byte_lengths] - 1,
            cumulative_chars[byte_ends - 1],
        )

    def decode(self, ids: Sequence[int]) -> str:
        return self._encoding.decode(ids)


def _split_long_whitespace_runs(text: str) -> list[str]:
    if len(text) <= _MAX_WHITESPACE_RUN:
        return [text]
    whitespace_spans = (match.span() for match in re.finditer(r"\s{2,}", text))
    split_offsets = [
        offset
        for start, end in whitespace_spans
        for offset in range(start + _MAX_WHITESPACE_RUN, end - 1, _MAX_WHITESPACE_RUN)
    ]
    return [
        text[start:end]
        for start, end in zip([0, *split_offsets], [*split_offsets, len(text)])
    ]


class TextEncoder:
    """Encodes UTF-8 texts as little-endian uint32 token ids, using a ``tokenizers`` JSON definition."""

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(bytes.decode, texts)), add_special_tokens=False
        )
        return [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings]


class _PlainWordEncoder:
    """Fast path for plain words that bypasses the tokenizer's preprocessing, which costs more than the BPE merges.

    For these words, CLIP-style preprocessing only lowercases and splits the letters from the punctuation.
    """

    def __init__(self, config: dict):
        overrides = {
            "normalizer": None,
            "pre_tokenizer": {"type": "WhitespaceSplit"},
            "added_tokens": [],
        }
        self._merges = TextEncoder(json.dumps(config | overrides))
        model = config["model"]
        self._ends_piece = np.zeros(max(model["vocab"].values()) + 1, bool)
        self._ends_piece[
            [
                token_id
                for token, token_id in model["vocab"].items()
                if token.endswith("</w>")
            ]
        ] = True

    @staticmethod
    def suits(config: dict) -> bool:
        model = config["model"]
        symbols = (
            chr(code_point) for code_point in _BYTE_TO_CODE_POINT if code_point != 0x20
        )
        return (
            all(
                config.get(step) == value
                for step, value in _CLIP_PIPELINE_CONFIG.items()
            )
            and model.get("end_of_word_suffix") == "</w>"
            and not (
                model.get("ignore_merges") or model.get("continuing_subword_prefix")
            )
            and all(f"{symbol}</w>" in model["vocab"] for symbol in symbols)
            and all(
                token["content"].startswith("<")
                for token in config.get("added_tokens", ())
            )
        )

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        letters = [word.rstrip(_PUNCTUATION) for word in words]
        punctuation = list(map(bytes.removeprefix, words, letters))
        pieces = (
            b" ".join(filter(None, chain.from_iterable(zip(letters, punctuation))))
            .decode()
            .lower()
            .encode()
        )
        (ids,) = self._merges.encode(
            [pieces.decode("latin-1").translate(_BYTE_TO_CODE_POINT).encode()]
        )
        piece_ends = 4 * np.flatnonzero(self._ends_piece[np.frombuffer(ids, "<u4")]) + 4
        word_ends = piece_ends[
            np.cumsum(np.fromiter(map(bool, punctuation), int) + 1) - 1
        ].tolist()
        return [ids[start:end] for start, end in zip([0, *word_ends], word_ends)]


class _WordCache(dict):
    """Maps words to token ids. A cache miss returns the sentinel and records the word in ``missed``."""

    def __init__(self):
        super().__init__()
        self.missed: list[bytes] = []

    def __missing__(self, word: bytes) -> bytes:
        self.missed.append(word)
        return _CACHE_MISS_SENTINEL


class WordEncoder(TextEncoder):
    """Caches ids per word for the same output several times faster. Requires a tokenizer that discards whitespace."""

    # Cache capacity, roughly 100 MB.
    REMEMBERED_WORDS = 680_000

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._known = _WordCache()
        config = json.loads(tokenizer_json)
        self._plain = (
            _PlainWordEncoder(config) if _PlainWordEncoder.suits(config) else None
        )
        (self._divider,) = super().encode([b"\0"])
        if self.encode([_WORD_PROBE_TEXT.encode()]) != super().encode(
            [_WORD_PROBE_TEXT.encode()]
        ):
            raise ValueError(
                "this tokenizer encodes white space, so its texts cannot be encoded word by word"
            )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        self._known.missed.clear()
        lookup_ids = self._known.__getitem__
        cached_runs = [
            b"".join(map(lookup_ids, text.split())).split(_CACHE_MISS_SENTINEL)
            for text in texts
        ]
        self._learn(list(dict.fromkeys(self._known.missed)))
        missed_ids = map(lookup_ids, self._known.missed)
        encoded = [
            b"".join([*chain.from_iterable(zip(runs, missed_ids)), last_run])
            for *runs, last_run in cached_runs
        ]
        # Evict the newest entries first, since frequent words tend to be cached early.
        if len(self._known) > self.REMEMBERED_WORDS:
            while len(self._known) > 0.8 * self.REMEMBERED_WORDS:
                self._known.popitem()
        return encoded

    def _learn(self, words: list[bytes]) -> None:
        plain_words = list(filter(_PLAIN_WORD.fullmatch, words)) if self._plain else []
        other_words = list(filterfalse(set(plain_words).__contains__, words))
        for start in range(0, len(words), 256):
            if batch := plain_words[start : start + 256]:
                self._known.update(zip(batch, self._plain.encode(batch)))
            if batch := other_words[start : start + 256]:
                self._known.update(zip(batch, self._encode_words(batch)))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words as one NUL-delimited text, or individually if the delimiter's ids do not split it cleanly."""
        (joined_ids,) = super().encode([b" \0 ".join(words)])
        encoded = joined_ids.split(self._divider) if self._divider else []
        if len(encoded) != len(words) or math.gcd(4, *map(len, encoded)) != 4:
            encoded = super().encode(words)
        return encoded
