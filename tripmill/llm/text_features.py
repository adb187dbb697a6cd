"""Language-agnostic text features for classifiers: surface statistics and a hashed bag of words."""

import math
import string

import numpy as np

from tripmill.llm.batches import word_hashes

# ASCII character classes. The fraction of a text's bytes in each class is a feature.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t",
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "symbols": "#$%&*+=@\\^_`|~",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in _CHARACTER_CLASSES.values()
    ]
)
_SHORT_WORD_BYTES = 3
_SHORT_LINE_BYTES = 30
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Signed feature hashing: each word adds to or subtracts from one bucket, so similar vocabularies get similar vectors.
_WORD_BUCKETS = 64

SHAPE_FEATURES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
    "short_lines",
    "unfinished_lines",
    "log_words",
    "log_word_bytes",
)

# Lower bounds that stop feature scaling from amplifying low-variance features or the many word buckets.
MIN_FEATURE_SCALES = np.repeat([0.05, 0.5], [len(SHAPE_FEATURES), _WORD_BUCKETS])


def text_features(text: bytes) -> tuple[np.ndarray | None]:
    """Return the full text's ``SHAPE_FEATURES`` (mostly ratios), then its word buckets, or None if it has no words."""
    words = text.lower().split()
    if not words:
        return (None,)
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = word_hashes(words)
    unique_hashes, word_counts = np.unique(hashes.view(np.int64), return_counts=True)
    trigram_hashes = np.sort(
        (hashes[:-2] * _HASH_MULTIPLIER + hashes[1:-1]) * _HASH_MULTIPLIER + hashes[2:]
    )
    word_stats = (
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES),
        word_counts.max() - 1,
        len(words) - len(word_counts),
        np.count_nonzero(trigram_hashes[1:] == trigram_hashes[:-1]),
    )
    line_stats = (
        len(lines) - len(set(lines)),
        sum(len(line) < _SHORT_LINE_BYTES for line in lines),
        sum(line[-1] not in b".!?\"'" for line in lines),
    )
    features = [
        *_CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text),
        *(count / len(words) for count in word_stats),
        *(count / len(lines) for count in line_stats),
        math.log(len(words)),
        math.log(word_lengths.mean()),
    ]
    signed_weights = np.sign(unique_hashes) * np.sqrt(word_counts / len(words))
    return (
        np.append(
            features,
            np.bincount(unique_hashes % _WORD_BUCKETS, signed_weights, _WORD_BUCKETS),
        ).astype(np.float32),
    )
