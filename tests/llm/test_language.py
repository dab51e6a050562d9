import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from cofollow.llm.language import (
    identify_languages,
    fit_language_prototypes,
    letter_bits,
    vectorise_texts,
)
from tests.llm.rows import collect_by_id, make_documents_df, generate_text

# Synthetic languages; the first two share an alphabet.
SYLLABLES = {
    "aa": "ta ne ri so lu ka".split(),
    "bb": "at en ir os ul ak tr".split(),
    "cc": "жи до пра ст ко".split(),
    "dd": "山 川 日 本 語 中".split(),
}


def reference_text_vector(text, dimensions):
    def encode_char(char):
        return 1 - 2 * np.unpackbits(letter_bits(ord(char), dimensions)[2]).astype(int)

    normalized = re.sub(r"[\W\d_]+", "\0", f" {text.lower()} ")
    trigram_counts = Counter(
        zip(normalized, normalized[1:], normalized[2:], strict=False)
    )
    trigram_vectors = (
        round(4 * count**0.5)
        * np.roll(encode_char(a), 2)
        * np.roll(encode_char(b), 1)
        * encode_char(c)
        for (a, b, c), count in trigram_counts.items()
    )
    return sum(trigram_vectors, np.zeros(dimensions))


def test_text_vectors_match_per_trigram_reference():
    texts = [
        *(generate_text(seed, 900) for seed in range(12)),
        "",
        "12 ?",
        "A",
        "Straße, 山川!",
        generate_text(0, 900, "qwxzvkjpbfgy"),
    ]
    assert np.array_equal(
        vectorise_texts(texts, 64), [reference_text_vector(text, 64) for text in texts]
    )
    assert not vectorise_texts(["", "?"], 64).any()


def test_identifies_language_of_short_unseen_texts(spark):
    def make_rows(seeds, n_words):
        seed_lang_pairs = zip(seeds, cycle(SYLLABLES), strict=False)
        return [
            (seed, generate_text(seed, n_words, SYLLABLES[lang]), lang)
            for seed, lang in seed_lang_pairs
        ]

    invalid_rows = [(None, "unlabelled", None), (None, "123", "zz"), (None, None, "zz")]
    prototypes = fit_language_prototypes(
        make_documents_df(spark, make_rows(range(40), 200) + invalid_rows)
    )
    assert prototypes.languages == tuple(SYLLABLES)
    mixed_lang_text = (
        generate_text(1, 20, SYLLABLES["aa"])
        + " "
        + generate_text(2, 60_000, SYLLABLES["cc"])
    )
    non_alpha_rows = [(1, None, "und"), (2, "", "und"), (3, "4² \u0301!", "und")]
    test_rows = [
        *make_rows(range(100, 300), 5),
        *non_alpha_rows,
        (4, mixed_lang_text, "cc"),
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, test_rows), prototypes)
    )
    assert {doc_id: row.lang_pred for doc_id, row in predictions.items()} == {
        doc_id: lang for doc_id, _, lang in test_rows
    }
    assert all(
        0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")
        for row in predictions.values()
    )


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_prototypes(
            make_documents_df(spark, [(1, "text", lang) for lang in "abc"]),
            max_languages=2,
        )
