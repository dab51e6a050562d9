"""All keys, passwords and digests in this module are fake test data."""

import random
import re
import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cofollow.llm.secret_scan import (
    MAX_CHARS_PER_TOKEN,
    _scan_text,
    find_secrets,
    redact_secrets,
)
from tests.llm.rows import collect_by_id, make_documents_df, generate_text

FAKE_API_KEY = "x9Qz7LmW2vKj8RtB4nYp6HcD"
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "paſſword",
    "to\u212aen",
    "AKIA",
    "QWERTYU1",
    "0a1b2c3d",
    *' =:"😀.-\n',
]


def reference_secret_matches(text):
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    case_insensitive_pattern = re.sub(
        "[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", keyword_pattern
    )
    rules = [
        (
            "assign",
            case_insensitive_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda match: match[1])


@pytest.fixture(scope="module")
def scan(vocabulary):
    return lambda text: _scan_text(
        vocabulary.encoding().encode_ordinary, MAX_CHARS_PER_TOKEN, text
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "secret = ", "0a1b2c3d0a1b2c3", "AKIAQWERTYU123456"]
        ),
        max_size=25,
    )
)
def test_pattern_findings_match_reference_regexes(scan, fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in scan(text) if finding.kind != "random"
    ] == reference_secret_matches(text)


def test_detects_random_keys_by_chars_per_token(scan):
    rng = random.Random(8)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 64)))
        for _ in range(1000)
    ]
    assert (
        sum(("random", 4, 4 + len(key), 4) in scan(f"use {key} now") for key in keys)
        >= 980
    )


@pytest.mark.parametrize(
    "text",
    [
        "internationalization Donaudampfschifffahrtsgesellschaft chteheitbergeerberer",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestUpload MAX_RETRY_COUNT_EXCEEDED usr/local/lib/python3",
        "3F2504E0-4F89-11D3-9A0C-0305E82C3301 user-3f2504e0-4f89-11d3-9a0c-0305e82c3301 01ARZ3NDEKTSV4RRFFQ69G5FAV",
        f"9233A8ECF7C5B09FE5949719B6B82BC439E9329B sha384-{FAKE_API_KEY} checksum: {FAKE_API_KEY} data:image/png;base64,{FAKE_API_KEY}",
        "-" * 100_000 + " " + "z" * 100_000,
        generate_text(3, 5000),
    ],
    ids=lambda text: text[:20],
)
def test_ignores_words_identifiers_and_digests(scan, text):
    assert scan(text) == []


def test_redacts_secret_values_and_preserves_other_text(spark, vocabulary):
    docs = make_documents_df(
        spark,
        [
            f'😀 token = "{"ab12" * 10}" and {FAKE_API_KEY}.',
            "password: short",
            None,
            "",
        ],
    )
    assert [
        tuple(finding)
        for finding in collect_by_id(find_secrets(docs, vocabulary))[0].findings
    ] == [
        ("assign", 2, 51, 11),
        ("hex", 11, 51, 11),
        ("random", 57, 81, 57),
    ]
    redacted = collect_by_id(redact_secrets(docs, vocabulary))
    assert redacted[0].text == '😀 token = "[SECRET]" and [SECRET].'
    assert [redacted[doc_id].text for doc_id in (1, 2, 3)] == [
        "password: short",
        None,
        "",
    ]


def test_does_not_redact_scientific_notation_with_digit_separators(spark, vocabulary):
    text = "weights = [2.50908_09287_30122_6727e+3, 1.42151_17583_16445_88870E-7]"
    assert (
        redact_secrets(make_documents_df(spark, [text]), vocabulary).first().text
        == text
    )
