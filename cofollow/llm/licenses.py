"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

A text is split into sentences, and those containing a legal keyword are normalised and mapped to the identifiers of
known licence sentences. Ordered rules are then matched against the sequence of identifiers. An unrecognised legal
sentence interrupts the sequence, so a licence with an added condition is not mistaken for the original.
"""

import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame

from cofollow.llm.license_rules import SKIPPABLE_SENTENCES, CATEGORIES, RULES, SENTENCES
from cofollow.llm.tasks import apply_scalar_udf, to_valid_utf8

UNKNOWN = "unknown"
NONE = "none"

_LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "distribut",
    "warrant",
    "software",
    "public domain",
    "under",
    "governed",
)
# An unrecognised sentence is reported as unknown only if it matches this narrower set of keywords.
_LICENSE_HINT_PATTERN = re.compile(
    r"\b(?:license[ds]?|copyright|permission|redistribut\w+|warrant(?:y|ies)|the software)\b"
)
_COMMENT_PREFIX_PATTERN = re.compile(
    r"^[ \t]*+(?:[#*;%>]++|/[/*]++|--++)", re.MULTILINE
)
# A field such as "License: MIT" is treated as a sentence that ends at the line break.
_LICENSE_FIELD_PATTERN = re.compile(
    r"(?:^[ \t]*+licen[cs]e|spdx-license-identifier):.*", re.MULTILINE
)
_SENTENCE_END_PATTERN = re.compile(r"\.(?<!\bv\.)(?<!\bver\.)[\"')]*+\s|\n[ \t\r]*+\n")
_WORD_PATTERN = re.compile(r"\d++(?:\.\d++)++|[^\W_]++")
# (pattern, replacement) pairs that standardise spelling, applied in order.
_NORMALISATION_RULES = (
    (re.compile(r"licenc"), "licens"),
    (re.compile(r"(?<=gpl)v?(?=\d)"), " "),
    (re.compile(r"\b(?:version|ver|v)\.?\s*+(?=\d)"), ""),
    (re.compile(r"(?<=\d)\.0\b"), ""),
    (re.compile(r"(?<=\d)\+"), " or later"),
    (re.compile(r"(?:copyright\s++)?©"), "copyright "),
)
# Sentences that do not indicate a licence on their own.
_NEUTRAL_SENTENCES = {"copyright", "or-later"}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licences in each document and return ``doc_id, licenses, category, sentences``.

    ``licenses`` holds the sorted, distinct SPDX identifiers; a notice without a version yields only the family name.
    ``category`` is the most restrictive of their categories. If no licence is found, it is ``unknown`` when legal
    sentences match no rule, and ``none`` otherwise, including for null or empty text. ``sentences`` lists the sentence
    identifiers in order. Texts are never truncated, and the first rule to match at a position takes precedence.
    Each input row produces one output row, including rows with null or duplicate ids. Other columns are ignored.
    """
    scan_result = apply_scalar_udf(
        recognise,
        to_valid_utf8(),
        "licenses ARRAY<STRING>, category STRING, sentences ARRAY<STRING>",
    )
    return docs.select("doc_id", scan_result.alias("scan")).select("doc_id", "scan.*")


def recognise(text: str) -> tuple[list[str], str, list[str]]:
    """Return a text's licences, their most restrictive category, and the identifiers of its legal sentences."""
    sentence_ids = list(_classify_sentences(text.lower()))
    sequence = "".join(f"<{sentence_id}>" for sentence_id in sentence_ids)
    matched_rules = {
        RULES[match.lastindex - 1]
        for match in _compile_rule_pattern().finditer(sequence)
    }
    if not matched_rules:
        return (
            [],
            UNKNOWN if set(sentence_ids) - _NEUTRAL_SENTENCES else NONE,
            sentence_ids,
        )
    category = max((rule.category for rule in matched_rules), key=CATEGORIES.index)
    return sorted({rule.license for rule in matched_rules}), category, sentence_ids


def _classify_sentences(text: str) -> Iterator[str]:
    if not _has_legal_keyword(text):
        return
    sentence_ids = list(SENTENCES)
    for sentence in _SENTENCE_END_PATTERN.split(
        _LICENSE_FIELD_PATTERN.sub(r". \g<0>. ", _COMMENT_PREFIX_PATTERN.sub("", text))
    ):
        if _has_legal_keyword(sentence):
            normalised = _normalise(sentence)
            matched_ids = [
                sentence_ids[match.lastindex - 1]
                for match in _compile_sentence_pattern().finditer(normalised)
            ]
            yield from matched_ids or (
                [UNKNOWN] if _LICENSE_HINT_PATTERN.search(normalised) else []
            )


def _has_legal_keyword(text: str) -> bool:
    return any(keyword in text for keyword in _LEGAL_KEYWORDS)


def _normalise(sentence: str) -> str:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = pattern.sub(replacement, sentence)
    return " ".join(_WORD_PATTERN.findall(sentence))


@cache
def _compile_sentence_pattern() -> re.Pattern:
    return re.compile(
        rf"(?<![^ ])(?:{'|'.join(f'({pattern})' for pattern in SENTENCES.values())})(?![^ ])"
    )


@cache
def _compile_rule_pattern() -> re.Pattern:
    special_tokens = {"...": f"(?:<(?:{'|'.join(SKIPPABLE_SENTENCES)})>)*+", "$": "$"}

    def token_to_regex(token: str) -> str:
        return (
            special_tokens.get(token)
            or f"(?:<{re.escape(token.rstrip('?'))}>){'?' * token.endswith('?')}"
        )

    return re.compile(
        "|".join(
            f"({''.join(map(token_to_regex, rule.sentences.split()))})"
            for rule in RULES
        )
    )
