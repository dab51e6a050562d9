"""Text features for the quality ranker, each computed over the full text and normalised to [0, 1]."""

import string
from zlib import crc32

import numpy as np

_UPPER, _LOWER, _DIGITS, _PUNCTUATION = (
    np.frombuffer(characters.encode(), np.uint8)
    for characters in (
        string.ascii_uppercase,
        string.ascii_lowercase,
        string.digits,
        string.punctuation,
    )
)
_SYMBOLS = np.setdiff1d(_PUNCTUATION, np.frombuffer(b""".,;:?'"()-""", np.uint8))
_WORD_LENGTH_BINS = np.array([1, 2, 4, 7, 11, 21])
_N_WORD_BUCKETS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_features(text: bytes) -> np.ndarray:
    """Extract length, case, punctuation, repetition, word length and hashed word features; all zeros if there are no words."""
    words = text.lower().split()
    n_words = max(len(words), 1)
    word_hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.splitlines() if line.strip()]
    n_upper = byte_counts[_UPPER].sum()
    bigrams = word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:]
    trigrams = bigrams[:-1] * _HASH_MULTIPLIER + word_hashes[2:]
    scalar_features = (
        min(1.0, np.log1p(len(words)) / 12),
        n_upper / max(n_upper + byte_counts[_LOWER].sum(), 20),
        byte_counts[_DIGITS].sum() / max(len(text), 20),
        min(1.0, byte_counts[_SYMBOLS].sum() / n_words),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        _count_duplicates(bigrams) / n_words,
        _count_duplicates(trigrams) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        max(len(lines) - 1, 0) / n_words,
    )
    histograms = (
        np.minimum(byte_counts[_PUNCTUATION], n_words),
        np.bincount(
            _WORD_LENGTH_BINS.searchsorted(word_lengths, "right") - 1,
            minlength=len(_WORD_LENGTH_BINS),
        ),
        np.bincount(
            word_hashes.view(np.int64) % _N_WORD_BUCKETS, minlength=_N_WORD_BUCKETS
        ),
    )
    return np.concatenate(
        [scalar_features, np.concatenate(histograms) / n_words], dtype=np.float32
    )


def _count_duplicates(values: np.ndarray) -> int:
    sorted_values = np.sort(values)
    return np.count_nonzero(sorted_values[1:] == sorted_values[:-1])


N_FEATURES = len(text_features(b""))
