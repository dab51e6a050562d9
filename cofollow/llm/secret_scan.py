"""Detect credentials in text using regex patterns and the tokenizer's compression ratio.

A BPE vocabulary has long tokens for human-written text but none for random strings: prose and code average three or
more characters per token, and a random key about 1.5. Digests and generated ids are equally random, so their
well-known formats are excluded first. The compression check only adds findings; it never suppresses a regex match.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cofollow.llm.columns import with_edited_text
from cofollow.llm.spans import replace_spans
from cofollow.llm.tasks import apply_batch_udf, to_valid_utf8
from cofollow.llm.vocabulary import Vocabulary

# Finding kinds, in tie-break order for findings with the same start offset. All but the last are regex-based.
SECRET_KINDS = ("assign", "access", "hex", "random")
MAX_CHARS_PER_TOKEN = 1.8
PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 12
_BARE_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}

# Every _BARE_PATTERNS match lies within a candidate, so only candidates need to be searched.
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_DIGEST_PATTERN = re.compile(
    r"(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:md5|sha1|sha256|sha384|sha512)-.+",
    re.IGNORECASE,
)
# Matches the prefix immediately before a digest or a base64-encoded file.
_DIGEST_LABEL_PATTERN = re.compile(
    r"""(?:\b(?:md5|sha-?\d+|h1|checksum|digest|etag|integrity)["' :=]{1,4}|;base64,)\Z""",
    re.I,
)
_LABEL_LOOKBEHIND_CHARS = 16
_UUID_PATTERN = re.compile(
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE
)
_ULID_PATTERN = re.compile(r"0[0-9A-HJKMNP-TV-Z]{25}")
_NUMBER_PATTERN = re.compile(r"[+-]?[\d_]++[eE][+-]?\d{1,3}")
_NAME_SEPARATOR_PATTERN = re.compile(r"[+/_-]")
# An identifier or path segment: a single-case or camelCase word with an optional short numeric suffix, or a number.
_NAME_PART_PATTERN = re.compile(
    r"(?:[a-z]{1,24}|[A-Z]{1,40}|[a-z]{0,24}+(?:[A-Z]{1,5}+[a-z]{3,24}+)++[A-Z]{0,4})\d{0,4}|\d*"
)

# Encode in chunks because BPE merging is quadratic in the length of an unbroken string.
_ENCODE_CHUNK_CHARS = 512

EncodeFn = Callable[[str], list[int]]


class Finding(NamedTuple):
    """A match as code point offsets, end exclusive. The secret value begins at ``value_start``, after any variable name."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secrets(
    docs: DataFrame, vocabulary: Vocabulary, max_ratio: float = MAX_CHARS_PER_TOKEN
) -> DataFrame:
    """Return ``doc_id, findings`` for each document, with findings sorted by start offset and then kind.

    - ``assign``: a value of 12 or more characters assigned to a password, secret, token or API key.
    - ``access``: ``AKIA`` followed by at least 14 uppercase letters or digits.
    - ``hex``: 16 or more lowercase hexadecimal digits.
    - ``random``: any other string of 16 or more base64 or base64url characters that is not a known digest or
      identifier and has at most ``max_ratio`` characters per token.

    Findings of the same kind never overlap, but different kinds may. Null or empty text has no findings, and long text
    is not truncated. Every row gets one result, including rows with null or duplicate ids. Other columns are ignored.
    """

    def scan_batch(texts: list[str]) -> Iterator[list[Finding]]:
        return map(
            partial(_scan_text, vocabulary.encoding().encode_ordinary, max_ratio), texts
        )

    findings = apply_batch_udf(
        scan_batch,
        to_valid_utf8(),
        "ARRAY<STRUCT<kind STRING, start BIGINT, end BIGINT, value_start BIGINT>>",
    )
    return docs.select("doc_id", findings.alias("findings"))


def redact_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_ratio: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret with ``placeholder``. Documents with null text or no secrets are returned unchanged."""

    def redact_batch(texts: list[str]) -> Iterator[str | None]:
        encode = vocabulary.encoding().encode_ordinary
        for text in texts:
            value_spans = [
                (finding.value_start, finding.end)
                for finding in _scan_text(encode, max_ratio, text)
            ]
            yield replace_spans(text, value_spans, placeholder) if value_spans else None

    return with_edited_text(
        docs, apply_batch_udf(redact_batch, to_valid_utf8(), "STRING")
    )


def _scan_text(encode: EncodeFn, max_ratio: float, text: str) -> list[Finding]:
    findings = []
    if "=" in text or ":" in text:
        assignments = (
            match
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_CHARS
        )
        findings += (
            Finding("assign", *match.span(), match.start(2)) for match in assignments
        )
    candidates = list(_CANDIDATE_PATTERN.finditer(text))
    for kind, pattern in _BARE_PATTERNS.items():
        matches = (
            match
            for candidate in candidates
            for match in pattern.finditer(text, *candidate.span())
        )
        findings += (Finding(kind, *match.span(), match.start()) for match in matches)
    matched_spans = {(finding.value_start, finding.end) for finding in findings}
    for candidate in candidates:
        if (
            candidate.span() not in matched_spans
            and not _is_known_non_secret(candidate)
            and _chars_per_token(encode, candidate[0]) <= max_ratio
        ):
            findings.append(Finding("random", *candidate.span(), candidate.start()))
    return sorted(
        findings, key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind))
    )


def _is_known_non_secret(match: re.Match) -> bool:
    """Return whether the match is an identifier, path, number, generated id or digest."""
    return bool(
        all(
            map(
                _NAME_PART_PATTERN.fullmatch,
                _NAME_SEPARATOR_PATTERN.split(
                    _UUID_PATTERN.sub("", match[0].rstrip("="))
                ),
            )
        )
        or _NUMBER_PATTERN.fullmatch(match[0])
        or _ULID_PATTERN.fullmatch(match[0])
        or _DIGEST_PATTERN.fullmatch(match[0])
        or _DIGEST_LABEL_PATTERN.search(
            match.string, max(0, match.start() - _LABEL_LOOKBEHIND_CHARS), match.start()
        )
    )


def _chars_per_token(encode: EncodeFn, value: str) -> float:
    chunks = (
        value[start : start + _ENCODE_CHUNK_CHARS]
        for start in range(0, len(value), _ENCODE_CHUNK_CHARS)
    )
    return len(value) / sum(len(encode(chunk)) for chunk in chunks)
