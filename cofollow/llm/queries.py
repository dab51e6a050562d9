"""Query entry points that take ``(spark, folder)`` and run one operator over a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm import corpus
from cofollow.llm.corpus import read_table
from cofollow.llm.decontamination import find_contamination
from cofollow.llm.embedding_dedup import cluster_duplicate_embeddings
from cofollow.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    fit_token_weights,
)
from cofollow.llm.language import identify_languages, fit_language_prototypes
from cofollow.llm.licenses import scan_licenses
from cofollow.llm.mixing import (
    balance_sources,
    assign_round_robin_weights,
    compute_document_sizes,
    word_count,
)
from cofollow.llm.quality import fit_quality_filter
from cofollow.llm.secret_scan import SECRET_KINDS, find_secrets
from cofollow.llm.simhash import cluster_by_simhash
from cofollow.llm.token_counts import export_and_count_tokens
from cofollow.llm.vocabulary import Vocabulary
from cofollow.scaling.scratch import new_scratch_path


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus to flat token files and return each document's token count."""
    docs = read_table(spark, folder, "documents")
    return export_and_count_tokens(
        docs, new_scratch_path(spark, "tokens"), Vocabulary.read()
    ).select("doc_id", "n_tokens")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies the article."""
    pages = read_table(spark, folder, "pages")
    texts = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix with at most three copies per document."""
    sizes = compute_document_sizes(read_table(spark, folder, "documents"), word_count())
    return balance_sources(
        sizes, assign_round_robin_weights(sizes, corpus.SOURCE_WEIGHTS)
    ).count_copies(sizes)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licences, comma-separated, with their category and the matching sentences."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("licenses").cast("bigint").alias("n_licenses"),
        "category",
        F.array_join("sentences", ",").alias("sentences"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of the matched item ids."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    quality_filter = fit_quality_filter(
        read_table(spark, folder, "documents"),
        corpus.read_training_labels(spark, folder),
    )
    held_out = corpus.is_quality_holdout().alias("held_out")
    return quality_filter.scores().select(
        "doc_id", held_out, "score", F.col("accepted").cast("int").alias("predicted")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's finding counts by kind, a digest of its regex findings, and all ``kind:start:end`` spans.

    An assignment's span includes the variable name. ``value_spans`` covers only the secret values.
    """
    *pattern_counts, random_count = (
        F.expr(
            f"bigint(size(filter(findings, finding -> finding.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in SECRET_KINDS
    )
    findings = F.col("findings")
    return find_secrets(
        read_table(spark, folder, "documents"), Vocabulary.read()
    ).select(
        "doc_id",
        *pattern_counts,
        F.sha2(
            _format_findings(
                F.filter(findings, lambda finding: finding["kind"] != "random")
            ),
            256,
        ).alias("base_sha256"),
        _format_findings(findings).alias("spans"),
        random_count,
        _format_findings(findings, "value_start").alias("value_spans"),
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs = read_table(spark, folder, "documents")
    held_out = corpus.is_language_holdout()
    predictions = identify_languages(
        docs, fit_language_prototypes(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its cluster, and whether deduplication keeps it."""
    return cluster_duplicate_embeddings(read_table(spark, folder, "embeddings"))


def _format_findings(findings: Column, start_field: str = "start") -> Column:
    return F.array_join(
        F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x[start_field], x["end"])
        ),
        ",",
    )


QUERIES = {
    query.__name__: query
    for query in (
        token_counts,
        html_extraction,
        source_mixing,
        simhash_dedup,
        license_scan,
        decontamination,
        quality_classifier,
        secret_scan,
        language_id,
        embedding_dedup,
    )
}
