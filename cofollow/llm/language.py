"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram is encoded by rotating its letter vectors according to
position and multiplying them (binding), and a text by summing its trigram vectors (bundling). A language's prototype
is the bundle of all its training texts, and each document is assigned the language with the highest cosine
similarity. Trigrams are weighted by the square root of their count so that frequent or repeated words do not dominate.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.tasks import Batches, map_batches, apply_batch_udf, to_valid_utf8

DIMENSIONS = 2048
MAX_LANGUAGES = 1024
UNDETERMINED_LANGUAGE = "und"

_CODE_POINT_BITS = 21
_TEXT_BATCH_SIZE = 256
_TRIGRAM_BATCH_SIZE = 1024
# Trigrams that occur in at least this many texts of a batch are bound once and bundled by matrix multiplication.
_SHARED_TRIGRAM_THRESHOLD = 8

# Distinct trigrams, each packed as three code points in one integer, and their counts or weights.
TrigramProfile = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguagePrototypes:
    """Language labels sorted by code point, with a unit prototype vector for each."""

    languages: tuple[str, ...]
    vectors: np.ndarray


def fit_language_prototypes(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguagePrototypes:
    """Fit one prototype per ``lang`` from the full ``text``, ignoring null languages and texts without letters.

    Trigrams are pre-aggregated within each task and then summed by language and trigram, so a dominant language does
    not cause data skew. Raises ``ValueError`` if the language count exceeds ``max_languages``, which bounds model size.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    texts = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    counts = map_batches(
        texts, _count_trigrams, "lang STRING, trigram BIGINT, count BIGINT"
    )
    # Round the weights to integers so that sums are exact regardless of aggregation order.
    weights = counts.groupBy("lang", "trigram").agg(
        F.expr("round(16 * sqrt(sum(count))) AS weight")
    )
    partial_vectors = map_batches(
        weights,
        partial(_bundle_languages, dimensions),
        "lang STRING, vector ARRAY<DOUBLE>",
    )
    sums = (
        partial_vectors.select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    language_vectors = sums.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(pos, value))).value AS vector")
    )
    prototype_table = (
        language_vectors.orderBy("lang").limit(max_languages + 1).toArrow()
    )
    if len(prototype_table) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    vectors = (
        prototype_table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, dimensions)
    )
    return LanguagePrototypes(
        tuple(prototype_table["lang"].to_pylist()), _l2_normalise(vectors)
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Return ``doc_id, lang_pred, score``: the nearest language and its cosine similarity, clamped to at least 0.

    Ties resolve to the first language. Null texts and texts without letters get ``und`` with score 0, as do all texts
    if there are no prototypes. Texts are never truncated. Each input row produces one output row, including rows with
    null or duplicate ids. Other columns are ignored.
    """
    prediction = apply_batch_udf(
        partial(_classify_texts, prototypes),
        to_valid_utf8(),
        "lang_pred STRING, score DOUBLE",
    )
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


@lru_cache(maxsize=2**14)
def letter_bits(point: int, dimensions: int) -> np.ndarray:
    """Return a letter's random vector rotated for each trigram position, as packed bits where 1 encodes -1."""
    bits = np.unpackbits(
        np.frombuffer(shake_128(point.to_bytes(3)).digest(dimensions // 8), np.uint8)
    )
    return np.packbits([np.roll(bits, shift) for shift in (2, 1, 0)], axis=1)


def vectorise_texts(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Return each text's bundled trigram vector. A run of separators counts as one letter with code point 0."""
    profiles = [
        (trigrams, np.rint(4 * np.sqrt(counts)))
        for trigrams, counts in map(_build_trigram_profile, texts)
    ]
    return _bundle_trigrams(profiles, dimensions, np.float32)


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookups: a letter mask, and a map that zeroes all but letters and combining marks."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(len(code_points)))), "U1"
    )
    return categories == "L", np.where(
        (categories == "L") | (categories == "M"), code_points, 0
    )


def _build_trigram_profile(text: str) -> TrigramProfile:
    is_letter, code_point_map = _build_code_point_tables()
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    if not is_letter.take(code_points).any():
        return code_points[:0], code_points[:0]
    code_points = code_point_map.take(code_points)
    code_points = code_points[
        np.append(True, (code_points[1:] | code_points[:-1]) != 0)
    ].astype(np.int64)
    return np.unique(
        code_points[:-2] << 2 * _CODE_POINT_BITS
        | code_points[1:-1] << _CODE_POINT_BITS
        | code_points[2:],
        return_counts=True,
    )


def _bundle_trigrams(
    profiles: Sequence[TrigramProfile], dimensions: int, dtype: type
) -> np.ndarray:
    """Return the weighted sum of each profile's trigram vectors. Signs are multiplied by XOR on packed bits."""
    profile_ids = np.repeat(
        np.arange(len(profiles)), [len(trigrams) for trigrams, _ in profiles]
    )
    weights = np.concatenate([weights for _, weights in profiles]).astype(dtype)
    trigrams, trigram_ids, doc_freqs = np.unique(
        np.concatenate([trigrams for trigrams, _ in profiles]),
        return_inverse=True,
        return_counts=True,
    )
    letters, letter_ids = np.unique(
        trigrams[:, None] >> np.array([2, 1, 0]) * _CODE_POINT_BITS
        & 2**_CODE_POINT_BITS - 1,
        return_inverse=True,
    )
    letter_vectors = np.array(
        [letter_bits(point, dimensions) for point in letters.tolist()]
    )

    def bind_trigrams(ids: np.ndarray) -> np.ndarray:
        first, second, third = letter_ids[ids].T
        return np.unpackbits(
            letter_vectors[first, 0]
            ^ letter_vectors[second, 1]
            ^ letter_vectors[third, 2],
            axis=1,
        ).astype(dtype)

    negative_weights = np.zeros((len(profiles), dimensions), dtype)
    is_shared = doc_freqs[trigram_ids] >= _SHARED_TRIGRAM_THRESHOLD
    for batch_ids in _pieces(np.flatnonzero(doc_freqs >= _SHARED_TRIGRAM_THRESHOLD)):
        entries = np.flatnonzero(
            is_shared & (trigram_ids >= batch_ids[0]) & (trigram_ids <= batch_ids[-1])
        )
        weight_matrix = np.zeros((len(profiles), len(batch_ids)), dtype)
        weight_matrix[
            profile_ids[entries], batch_ids.searchsorted(trigram_ids[entries])
        ] = weights[entries]
        negative_weights += weight_matrix @ bind_trigrams(batch_ids)
    rare_entries = np.flatnonzero(~is_shared)
    for profile_id, profile_entries in enumerate(
        np.split(
            rare_entries,
            profile_ids[rare_entries].searchsorted(np.arange(1, len(profiles))),
        )
    ):
        for entries in _pieces(profile_entries):
            negative_weights[profile_id] += weights[entries] @ bind_trigrams(
                trigram_ids[entries]
            )
    return (
        np.bincount(profile_ids, weights, len(profiles))[:, None] - 2 * negative_weights
    )


def _pieces(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + _TRIGRAM_BATCH_SIZE]
        for start in range(0, len(values), _TRIGRAM_BATCH_SIZE)
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _split_batches_by_language(
    batches: Batches,
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Batches):
    for language, rows in _split_batches_by_language(batches):
        for texts in batched(rows["text"], 8 * _TEXT_BATCH_SIZE):
            trigrams, counts = map(
                np.concatenate,
                zip(
                    *(_build_trigram_profile(text.as_py()) for text in texts),
                    strict=True,
                ),
            )
            grouped = pa.table({"trigram": trigrams, "count": counts}).group_by(
                "trigram", use_threads=False
            )
            for sums in grouped.aggregate([("count", "sum")]).to_batches():
                yield {
                    "lang": pa.repeat(language, len(sums)),
                    "trigram": sums["trigram"],
                    "count": sums["count_sum"],
                }


def _bundle_languages(dimensions: int, batches: Batches):
    for language, rows in _split_batches_by_language(batches):
        profile = (rows["trigram"].to_numpy(), rows["weight"].to_numpy())
        yield {
            "lang": [language],
            "vector": list(_bundle_trigrams([profile], dimensions, np.float64)),
        }


def _classify_texts(
    prototypes: LanguagePrototypes, texts: list[str]
) -> Iterator[tuple[str, float]]:
    for text_batch in batched(texts, _TEXT_BATCH_SIZE):
        for vector in _l2_normalise(
            vectorise_texts(text_batch, prototypes.vectors.shape[1])
        ):
            if prototypes.languages and vector.any():
                similarities = (prototypes.vectors @ vector).round(12)
                yield prototypes.languages[similarities.argmax()], min(
                    max(similarities.max(), 0.0), 1.0
                )
            else:
                yield UNDETERMINED_LANGUAGE, 0.0
