from collections import Counter

import numpy as np
import pytest

from cofollow.llm.token_counts import (
    TokenFormat,
    export_and_count_tokens,
    list_token_files,
    scan_token_files,
)
from tests.llm.rows import make_documents_df, generate_text

EOS_TOKEN_ID = 9


def reference_split_documents(tokens):
    documents, start = [], 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    return documents + [(len(documents), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (7, ">u4"), (10_000, "<u2")]
)
def test_reassembles_documents_across_block_boundaries(
    spark, tmp_path, block_tokens, dtype
):
    tokens_by_file = {
        "random": np.random.default_rng(1).integers(0, 10, 300).tolist(),
        "spanning many blocks": [1] * 50 + [EOS_TOKEN_ID] + [2] * 30 + [EOS_TOKEN_ID],
        "only-separators": [EOS_TOKEN_ID] * 8,
        "on-the-boundary": [1] * 6 + [EOS_TOKEN_ID, EOS_TOKEN_ID] + [1] * 6,
        "unterminated": [3] * 15,
        "separator-bytes-across-tokens": [EOS_TOKEN_ID << 8, 0, EOS_TOKEN_ID],
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x09" * (name == "random")
        )
    files_df = list_token_files(spark, str(tmp_path))
    rows = scan_token_files(
        files_df.union(files_df), TokenFormat(EOS_TOKEN_ID, dtype), block_tokens
    ).collect()
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in rows) == sorted(
        (name, *document)
        for name, tokens in tokens_by_file.items()
        for document in reference_split_documents(tokens)
    )


def test_exported_token_ranges_decode_to_original_texts(spark, tmp_path, vocabulary):
    rows = [
        (1, "Hello world"),
        (1, "Hello world"),
        (2, None),
        (3, ""),
        (None, "a <|endoftext|> b"),
        (4, "é😀\0"),
    ]
    rows.append((5, generate_text(5, 30_000)))
    # Simulate an orphan file left by a lost executor.
    (tmp_path / "tokens-orphan.bin").write_bytes(b"\x01\x00\x50\xc4")
    token_ranges = export_and_count_tokens(
        make_documents_df(spark, rows), str(tmp_path), vocabulary, block_tokens=4096
    ).collect()

    def decode_text(row):
        tokens = np.fromfile(
            row.path.removeprefix("file:"),
            "<u2",
            row.n_tokens,
            offset=2 * row.first_token,
        )
        return vocabulary.encoding().decode(tokens.tolist())

    assert Counter((row.doc_id, decode_text(row)) for row in token_ranges) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert {row.doc_id: row.n_tokens for row in token_ranges}.items() >= {
        1: 2,
        2: 0,
        3: 0,
    }.items()


def test_encodes_very_long_whitespace_runs(vocabulary):
    text = "it's é  \n" + "\n" * 100_001 + " 42 end "
    assert vocabulary.encode(text) == vocabulary.encoding().encode_ordinary(text)
    assert len(vocabulary.encode(" " * 1_200_000 + "x")) == 1_200_000
