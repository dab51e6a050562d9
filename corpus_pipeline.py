"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark,
and processes the full output of the previous stage. All document columns are preserved. See the operators' docstrings
for how nulls, ties and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cofollow.llm.corpus import SOURCE_WEIGHTS, read_table, read_training_labels
from cofollow.llm.decontamination import remove_contamination
from cofollow.llm.mixing import (
    balance_sources,
    assign_round_robin_weights,
    compute_document_sizes,
    word_count,
)
from cofollow.llm.quality import fit_quality_filter
from cofollow.llm.secret_scan import redact_secrets
from cofollow.llm.simhash import drop_near_duplicates
from cofollow.llm.vocabulary import Vocabulary
from cofollow.scaling.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. Nothing is dropped unless both good and bad labels exist.

    Only the full text is scored, with null treated as empty, so duplicate rows and tied scores get the same result.
    """
    return fit_quality_filter(docs, read_training_labels(spark, sf_dir)).keep_accepted(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words form a single cluster.

    Null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Null, empty and uncontaminated texts are unchanged, and duplicate rows are treated identically.
    """
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped, and null and empty texts are unchanged."""
    return redact_secrets(docs, Vocabulary.read())


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to give each source its target share of words, and number the copies.

    Null counts as a separate source. Texts with no words are dropped, and duplicate rows get the same number of copies.
    """
    sizes = compute_document_sizes(docs, word_count())
    return balance_sources(
        sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    ).repeat_documents(docs, word_count())


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
