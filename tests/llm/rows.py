"""Builders for small test corpora. All texts are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size key plan copy rate copies fingerprint identity smallest component cut edited report findings scan guess "
    "strength score good features path ordinal node tile dimensions held_out count weight"
).split()

_SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou ly".split()


def generate_text(seed, n_words, syllables=_SYLLABLES):
    """Generate sentences of random pseudo-words from a seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


# The password is a dummy value.
EDGE_CASE_TEXTS = [
    "password=0123456789abcdef",
    None,
    "",
    " \n",
    "\0😀",
    generate_text(1, 40_000),
    generate_text(2, 50),
    generate_text(2, 50),
    "$ $ $ $ $",
]
EDGE_CASE_TABLES = {
    "documents": [
        *(
            (doc_id, text, "en", "web", None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *[
            (20, generate_text(3, 30), None, None, 1),
            (None, generate_text(4, 30), "de", "web", 1),
            (None,) * 5,
        ]
        * 2,
    ],
    "labels": [(6, 1), (6, 1), (8, 0), (1, None), (None, 0), (20, 1)],
    "benchmark": [
        (1, generate_text(2, 12)),
        (1, generate_text(2, 12)),
        (2, None),
        (None, generate_text(3, 4)),
        (3, ""),
    ],
    "pages": [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<article>é😀</article>")] * 2,
    ],
    "embeddings": [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (None, [1.0, 0.1], 1),
        (2, None, None),
        (3, [None, 1.0], 1),
    ],
}


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (given sequential ids) or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMNS, "Size_", "odd.name"]}
    )


def write_corpus(spark, corpus_dir, **tables):
    """Write every corpus table with conflicting columns added. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.createDataFrame(tables.get(name, []), schema).coalesce(2)
        with_conflicting_columns(df).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
