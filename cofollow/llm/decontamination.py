"""Detect and remove benchmark contamination using a suffix automaton built from the benchmark items.

Each document is scanned in the task that reads it, so the corpus is never shuffled. A benchmark of up to
``shard_bytes`` uses a single automaton. For a larger one, each task indexes only the candidate items for its batch of
documents, in shards of at most roughly ``shard_bytes``.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.benchmark_items import (
    WORD_PATTERN,
    InMemoryBenchmark,
    BenchmarkItem,
    ContaminationThresholds,
    ParquetBenchmark,
    prepare_benchmark,
    words_of,
)
from cofollow.llm.columns import get_unique_column_name, with_edited_text
from cofollow.llm.spans import Span, merge_spans, replace_spans
from cofollow.llm.suffix_automaton import SuffixAutomaton
from cofollow.llm.tasks import apply_batch_udf, to_utf8_bytes

# An automaton uses about 100x the memory of the items it indexes.
SHARD_BYTES = 2**21
MAX_CONTAMINATED_FRACTION = 0.5

PreparedBenchmark = InMemoryBenchmark | ParquetBenchmark


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Match documents against a benchmark (``item_id, text``) and return ``doc_id, n_words, n_hit, item_ids, spans``.

    ``spans`` holds the contaminated spans as word offsets (end exclusive), and ``n_hit`` is their total length.
    ``item_ids`` holds the distinct ids of the matched items as sorted strings. An item with no words never matches,
    and an item with a null id matches but is not listed. An empty benchmark produces no matches. Null text counts as
    zero words, and long text is never truncated. Each input row produces one output row, including rows with null or
    duplicate ids. Other columns are ignored.
    """
    report = apply_batch_udf(
        partial(
            _report_contamination,
            prepare_benchmark(benchmark, limits, shard_bytes),
            limits,
        ),
        to_utf8_bytes(),
        "n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>",
    )
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    max_contaminated_fraction: float = MAX_CONTAMINATED_FRACTION,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace each contaminated span in the documents with a space.

    Removing a span can join words into a new match, so removal repeats until no matches remain. Documents that lose
    more than ``max_contaminated_fraction`` of their words are dropped. Clean and null texts are left unchanged.
    """
    items = prepare_benchmark(benchmark, limits, shard_bytes)
    decontaminated = apply_batch_udf(
        partial(_decontaminate_texts, items, limits),
        to_utf8_bytes(),
        "text STRING, lost DOUBLE",
    )
    temp_col = get_unique_column_name(docs, "cut")
    # Explode a one-element array so the optimiser does not evaluate the UDF twice, for the filter and for the text.
    filtered_docs = docs.withColumn(
        temp_col, F.explode(F.array(decontaminated))
    ).filter(F.col(temp_col)["lost"] <= max_contaminated_fraction)
    return with_edited_text(filtered_docs, F.col(temp_col)["text"]).drop(temp_col)


@lru_cache(maxsize=1)
def _build_automaton(
    shard: tuple[BenchmarkItem, ...], limits: ContaminationThresholds
) -> SuffixAutomaton:
    tokenised_items = ((item_id, words_of(text)) for item_id, text in shard)
    return SuffixAutomaton(
        (item_id, words, limits.window(len(words)))
        for item_id, words in tokenised_items
    )


def _scan(
    items: PreparedBenchmark, limits: ContaminationThresholds, texts: list[bytes]
) -> list[tuple[int, list[Span], set]]:
    """Return the word count, contaminated spans and matched item ids for each text."""
    results = [(0, [], set())] * len(texts)
    for shard in items.shards_for(texts):
        automaton = _build_automaton(shard, limits)
        for index, text in enumerate(texts):
            words = words_of(text)
            spans, item_ids = automaton.find(words)
            _, previous_spans, previous_ids = results[index]
            results[index] = (
                len(words),
                merge_spans(spans + previous_spans),
                item_ids | previous_ids,
            )
    return results


def _report_contamination(
    items: PreparedBenchmark, limits: ContaminationThresholds, texts: list[bytes]
) -> Iterator[tuple]:
    for n_words, spans, item_ids in _scan(items, limits, texts):
        yield n_words, sum(end - start for start, end in spans), sorted(
            item_ids - {None}
        ), spans


def _decontaminate_texts(
    items: PreparedBenchmark, limits: ContaminationThresholds, texts: list[bytes]
) -> Iterator[tuple[str | None, float]]:
    """Yield each decontaminated text (None if it was already clean) and the fraction of its words removed."""
    edited_texts = {}
    pending_texts = dict(enumerate(texts))
    while pending_texts:
        scan_results = zip(
            pending_texts.items(),
            _scan(items, limits, list(pending_texts.values())),
            strict=True,
        )
        pending_texts = {
            index: _remove_word_spans(text, spans)
            for (index, text), (_, spans, _) in scan_results
            if spans
        }
        edited_texts |= pending_texts
    for index, text in enumerate(texts):
        if index in edited_texts:
            yield edited_texts[index].decode(), 1 - len(
                words_of(edited_texts[index])
            ) / len(words_of(text))
        else:
            yield None, 0.0


def _remove_word_spans(text: bytes, word_spans: list[Span]) -> bytes:
    byte_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    return replace_spans(
        text,
        [(byte_spans[start][0], byte_spans[end - 1][1]) for start, end in word_spans],
        b" ",
    )
