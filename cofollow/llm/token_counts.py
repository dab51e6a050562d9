"""Count the tokens of each document in flat token files by scanning for separators.

A flat token file is the format that trainers memory-map: fixed-width token ids, an end-of-document id after each
document, and no index. The blocks of a file are scanned in parallel. A prefix scan over one summary row per block
then computes the number of documents before each block and the start offset of the document that continues into it.
"""

from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cofollow.files import Folder
from cofollow.llm.tasks import Batches, map_batches, resolve_filesystem, to_valid_utf8
from cofollow.llm.vocabulary import Vocabulary
from cofollow.scaling.scratch import materialize, materialize_with_metrics
from cofollow.scaling.skew import compute_task_count

BLOCK_TOKENS = 2**22

_MAX_BLOCKS_PER_TASK = 64


@dataclass(frozen=True)
class TokenFormat:
    """The end-of-document token id and the NumPy dtype used to store token ids."""

    separator: int
    dtype: str = "<u2"

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "TokenFormat":
        """Return the narrowest format that fits a separator id outside the vocabulary."""
        separator = vocabulary.first_free_id
        return cls(separator, "<u2" if separator < 2**16 else "<u4")

    @property
    def width(self) -> int:
        """Bytes per token."""
        return np.dtype(self.dtype).itemsize


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``path, n_bytes`` for the files in a folder or matching a glob, without reading their contents."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path", "length AS n_bytes")
    )


def scan_token_files(
    files: DataFrame, layout: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return ``path, ordinal, first_token, n_tokens, terminated`` for each document in ``files`` (``path, n_bytes``).

    Ordinals and token offsets are zero-based within each file. Separators are not counted, so two consecutive
    separators delimit an empty document. Tokens after a file's last separator form a document that is not
    ``terminated``, and a trailing partial token is ignored. Paths are deduplicated; a null path or size is skipped.
    """
    file_sizes = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.expr(f"max(n_bytes) DIV {layout.width} AS total"))
    )
    block_starts = F.explode(
        F.expr(f"sequence(0L, total - 1, {block_tokens:d}L)")
    ).alias("start")
    blocks, metrics = materialize_with_metrics(
        file_sizes.filter("total > 0").select("path", "total", block_starts),
        count="count(*)",
    )
    num_tasks = compute_task_count(
        files.sparkSession, metrics["count"], 1, _MAX_BLOCKS_PER_TASK
    )
    block_summaries = materialize(
        map_batches(
            blocks.repartition(num_tasks),
            partial(_find_document_ends, layout, block_tokens),
            "path STRING, total BIGINT, start BIGINT, n_ends BIGINT, last_end BIGINT, ends ARRAY<BIGINT>",
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = block_summaries.select(
        "path",
        "start",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    documents_expr = """inline(transform(ends, (stop, i) -> struct(
        n_before + i AS ordinal, coalesce(get(ends, i - 1), end_before) + 1 AS first_token, stop AS stop)))"""
    return (
        block_summaries.join(block_offsets, ["path", "start"])
        .selectExpr("path", "total", documents_expr)
        .selectExpr(
            "path",
            "ordinal",
            "first_token",
            "stop - first_token AS n_tokens",
            "stop < total AS terminated",
        )
    )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary
) -> DataFrame:
    """Tokenize the texts into new flat files in ``folder`` and return the manifest ``doc_id, path, n_bytes, ordinal``.

    Each task attempt writes uniquely named files, and only successful attempts appear in the manifest.
    Read files through the manifest, since the folder may also contain orphaned files from lost executors.
    """
    output_folder = Folder(docs.sparkSession, folder)
    output_folder.make()
    write_partition = partial(
        _write_files, output_folder.location(), vocabulary, TokenFormat.of(vocabulary)
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    return materialize(
        map_batches(
            texts,
            write_partition,
            "doc_id BIGINT, path STRING, n_bytes BIGINT, ordinal BIGINT",
        )
    )


def export_and_count_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Export the documents as token files, then scan the files to return ``doc_id, n_tokens, path, first_token``.

    A null or empty text has 0 tokens. Special token strings are encoded as ordinary text, and texts are never
    truncated. Each input row produces one output row, even with a null or duplicate id. Other columns are ignored.
    """
    manifest = write_token_files(docs, folder, vocabulary)
    counts = scan_token_files(manifest, TokenFormat.of(vocabulary), block_tokens)
    return manifest.join(counts, ["path", "ordinal"], "left").select(
        "doc_id", "n_tokens", "path", "first_token"
    )


def _find_document_ends(layout: TokenFormat, block_tokens: int, batches: Batches):
    for block in (block for batch in batches for block in batch.to_pylist()):
        start, total = block["start"], block["total"]
        length = min(block_tokens, total - start)
        fs, path = resolve_filesystem(block["path"])
        with fs.open_input_file(path) as file:
            tokens = np.frombuffer(
                file.read_at(length * layout.width, start * layout.width),
                layout.dtype,
                length,
            )
        ends = np.flatnonzero(tokens == layout.separator) + start
        if start + length == total and tokens[-1] != layout.separator:
            ends = np.append(ends, total)
        summary = {
            **block,
            "n_ends": len(ends),
            "last_end": ends[-1] if len(ends) else None,
            "ends": ends,
        }
        yield {name: [value] for name, value in summary.items()}


def _write_files(
    folder: str, vocabulary: Vocabulary, layout: TokenFormat, batches: Batches
):
    for batch in batches:
        uri = f"{folder}/tokens-{uuid4().hex}.bin"
        fs, path = resolve_filesystem(uri)
        with fs.open_output_stream(path, buffer_size=2**20) as file:
            for text in batch["text"]:
                file.write(
                    np.array(
                        [*vocabulary.encode(text.as_py()), layout.separator],
                        layout.dtype,
                    ).tobytes()
                )
            size = file.tell()
        ids = batch["doc_id"]
        yield {
            "doc_id": ids,
            "path": [uri] * len(ids),
            "n_bytes": [size] * len(ids),
            "ordinal": range(len(ids)),
        }
