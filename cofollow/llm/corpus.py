"""Readers and preprocessing settings for a corpus stored as a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables.

    - ``documents``: ``doc_id, text, lang, source``
    - ``labels``: ``doc_id, quality``
    - ``benchmark``: ``item_id, text``
    - ``pages``: ``page_id, url, html``
    - ``embeddings``: ``vec_id, embedding, label``
    """
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def is_quality_holdout() -> Column:
    """Return a predicate for the fifth of documents whose labels are held out to evaluate the quality ranker."""
    return _is_in_fold(0, 5)


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents held out to evaluate the language prototypes."""
    return _is_in_fold(1, 3)


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the quality ranker's training labels, excluding the holdout set."""
    return read_table(spark, corpus_dir, "labels").filter(~is_quality_holdout())


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. A null id belongs to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)
