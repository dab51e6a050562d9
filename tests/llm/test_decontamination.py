import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cofollow.llm.benchmark_items import ContaminationThresholds, prepare_benchmark
from cofollow.llm.decontamination import find_contamination, remove_contamination
from cofollow.llm.suffix_automaton import SuffixAutomaton
from tests.llm.rows import (
    TABLE_SCHEMAS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=14)
LONG_TEXT = "one two three four five six seven eight nine ten eleven twelve"
# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (10, LONG_TEXT),
    *[(9, f"zero {LONG_TEXT}")] * 2,
    (3, "Émile's key"),
    (4, "?!"),
    (5, None),
    (None, "no id"),
]


@settings(max_examples=400)
@given(
    st.lists(WORDS_STRATEGY, max_size=5),
    WORDS_STRATEGY,
    st.integers(1, 5),
    st.sampled_from([0.3, 0.5, 1.0]),
)
def test_suffix_automaton_finds_all_matching_windows(texts, words, length, coverage):
    items = [
        (item_id, item, ContaminationThresholds(length, coverage).window(len(item)))
        for item_id, item in enumerate(texts)
    ]
    occurrences = {
        (item_id, (start, start + window))
        for item_id, item, window in items
        for offset in range(len(item) - window + 1)
        for start in range(len(words))
        if words[start : start + window] == item[offset : offset + window]
    }
    spans, matched_ids = SuffixAutomaton(items).find(words)
    assert (set(spans), matched_ids) == (
        {span for _, span in occurrences},
        {item_id for item_id, _ in occurrences},
    )


@pytest.mark.parametrize("shard_bytes", [10_000, 60])
def test_counts_hits_with_and_without_benchmark_sharding(spark, shard_bytes):
    texts = [
        "So: ONE, two; three_four five six seven eight nine ten. Done",
        "one two three four five six seven eight nine",
        "Émile S KEY, émile's key",
        f"{generate_text(1, 40_000)} no id",
        None,
    ]
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    reports = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts), benchmark, shard_bytes=shard_bytes
        )
    )
    assert [tuple(reports[doc_id])[1:] for doc_id in range(5)] == [
        (12, 10, ["10", "9"], [(1, 11)]),
        (9, 0, [], []),
        (6, 3, ["3"], [(0, 3)]),
        (40_002, 2, [], [(40_000, 40_002)]),
        (0, 0, [], []),
    ]


def test_task_indexes_only_candidate_benchmark_items(spark):
    unrelated = [
        (item_id, generate_text(item_id, 3 + item_id % 30))
        for item_id in range(100, 400)
    ]
    items = prepare_benchmark(
        spark.createDataFrame(BENCHMARK_ITEMS + unrelated, TABLE_SCHEMAS["benchmark"]),
        ContaminationThresholds(),
        shard_bytes=60,
    )
    shards = list(items.shards_for([b"", LONG_TEXT.upper().encode(), b"with no id"]))
    assert len(shards) > 1 and {
        item_id for shard in shards for item_id, _ in shard
    } == {"10", "9", None}
    assert (
        list(items.shards_for([b"nothing known"]))
        == list(items.shards_for([b""]))
        == [()]
    )


@pytest.mark.parametrize(
    "limits", [ContaminationThresholds(), ContaminationThresholds(6, 0.5)]
)
def test_stored_and_in_memory_benchmarks_produce_same_reports(spark, limits):
    items = [(item_id, generate_text(item_id, item_id % 25)) for item_id in range(200)]
    excerpts = (" ".join(text.split()[item_id % 3 : 14]) for item_id, text in items)
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(-seed, 20)} {excerpt}"
            for seed, excerpt in enumerate(excerpts, 1000)
        ],
    )
    benchmark = spark.createDataFrame(items, TABLE_SCHEMAS["benchmark"])
    in_memory, stored = (
        collect_by_id(find_contamination(docs, benchmark, limits, shard_bytes))
        for shard_bytes in (10**6, 500)
    )
    assert stored == in_memory and sum(row.n_hit > 0 for row in stored.values()) > 100


@pytest.mark.parametrize("shard_bytes", [10_000, 60])
def test_removes_all_contamination_and_preserves_clean_text(spark, shard_bytes):
    filler = generate_text(2, 30)
    texts = [
        f"{filler} é: {LONG_TEXT}! End",
        f"{filler} no {LONG_TEXT} id",
        f"{LONG_TEXT} and so on",
        f" {filler}\n",
        None,
        "",
    ]
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    cleaned = remove_contamination(
        make_documents_df(spark, texts), benchmark, shard_bytes=shard_bytes
    )
    assert (
        cleaned._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython")
        == 1
    )
    actual = collect_by_id(cleaned)
    expected = {0: f"{filler} é:  ! End", 1: f"{filler}  ", 3: texts[3], 4: None, 5: ""}
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert actual[0].n_chars == len(expected[0])
