"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009).

Labelled pages are used to estimate the probability that a token belongs to the article, given its kind and whether it
is inside the page's most likely content container. A word scores that probability, and a tag is penalised by the odds
against it. Words therefore always score positive and tags negative: a paragraph break has a negligible penalty, while
a layout block boundary outweighs many words. A single linear scan then finds the span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.html_tokens import INLINE_TAGS, tokenise_page
from cofollow.llm.tasks import Batches, map_batches, apply_scalar_udf, to_valid_utf8

MAX_TRAINING_PAGES = 20_000

# Prior probability that each kind of token belongs to the article.
_PRIORS = {
    "word": 0.9,
    "link": 0.2,
    **{f"<{name}>": 0.95 for name in INLINE_TAGS},
    **{
        f"<{name}>": 0.9
        for name in "p br h1 h2 h3 h4 h5 h6 blockquote pre figure figcaption".split()
    },
    **{f"<{name}>": 0.4 for name in "a ul ol li dl dt dd th advert unseen".split()},
    **{
        f"<{name}>": 0.2
        for name in "text section table thead tbody tr td hr sidebar notice form links".split()
    },
    **{f"<{name}>": 0.08 for name in "div article main header other".split()},
    **{
        f"<{name}>": 0.02
        for name in "html head body menu masthead footer comments".split()
    },
}
# The weight of the prior in tokens, and the margin that keeps probabilities away from 0 and 1.
_PRIOR_PSEUDOCOUNT = 5
_MARKED_PRIOR = 1e-4

# The page's content container hint (``clue``), whether the token is inside that container, and the token kind.
TokenContext = tuple[str, bool, str]


@dataclass(frozen=True)
class TokenWeights:
    """Learned score per word or tag for each context. Unseen contexts fall back to their prior."""

    learned: Mapping[TokenContext, float] = field(default_factory=dict)

    def of(self, context: TokenContext) -> float:
        """Return the weight for a context: positive for words, negative for tags."""
        return self.learned.get(context) or _compute_token_weight(context, 0, 0)


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Return ``html, content_start, content_end`` for pages whose markup identifies the article.

    This produces training data without manual labelling. Roughly ``max_pages`` pages are sampled by hash.
    """
    hash_bucket = F.pmod(F.xxhash64("page_id", "url"), F.lit(max(pages.count(), 1)))
    sampled_pages = pages.filter(hash_bucket < max_pages).select(
        to_valid_utf8("html").alias("html")
    )
    regions = apply_scalar_udf(
        _find_marked_regions,
        F.col("html"),
        "ARRAY<STRUCT<content_start BIGINT, content_end BIGINT>>",
    )
    return sampled_pages.select("html", F.inline(regions))


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights from ``html, content_start, content_end``, with offsets in code points (end exclusive).

    Rows with nulls are ignored. Only one row of counts per context, a few hundred in total, is collected to the driver.
    """
    pages = (
        labelled_pages.select("html", "content_start", "content_end")
        .dropna()
        .withColumn("html", to_valid_utf8("html"))
    )
    partial_counts = map_batches(
        pages,
        _count_tokens,
        "clue STRING, within BOOLEAN, kind STRING, inside BIGINT, total BIGINT",
    )
    context_counts = (
        partial_counts.groupBy("clue", "within", "kind")
        .sum("inside", "total")
        .collect()
    )
    return TokenWeights(
        {row[:3]: _compute_token_weight(row[:3], *row[3:]) for row in context_counts}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Return ``page_id, url, text`` for each page. The text is empty if ``html`` is null or contains no article.

    Pages are never truncated, and ties are broken in favour of the earlier span. Each input row produces one output
    row with its id and URL unchanged, even if null or duplicated. Other columns are ignored.
    """
    text = apply_scalar_udf(
        lambda html: extract_page_text(html, weights), to_valid_utf8("html"), "STRING"
    )
    return pages.select("page_id", "url", text.alias("text"))


def extract_page_text(html: str, weights: TokenWeights) -> str:
    """Return the text of the highest-scoring span, with blocks separated by a space and whitespace collapsed."""
    tokens, hints = tokenise_page(html)
    hint, offsets = next(iter(hints.items()))
    scores = (
        token.size
        * weights.of((hint, token.offset in offsets, _get_token_kind(token.feature)))
        for token in tokens
    )
    return " ".join(
        "".join(token.text for token in tokens[find_max_subarray(scores)]).split()
    )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice with the maximum sum, breaking ties by earliest end, or an empty slice if no sum is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _get_token_kind(feature: str) -> str:
    return feature if feature in _PRIORS else "<other>"


def _get_prior(hint: str, in_container: bool, kind: str) -> float:
    if hint == "whole":
        return _PRIORS[kind]
    if in_container:
        return 0.99
    return _MARKED_PRIOR if hint == "marked" else _PRIORS[kind] / 3


def _compute_token_weight(
    context: TokenContext, article_count: int, total_count: int
) -> float:
    probability = min(
        max(
            (article_count + _PRIOR_PSEUDOCOUNT * _get_prior(*context))
            / (total_count + _PRIOR_PSEUDOCOUNT),
            _MARKED_PRIOR,
        ),
        1 - _MARKED_PRIOR,
    )
    return (
        (probability - 1) / probability if context[2].startswith("<") else probability
    )


def _find_marked_regions(html: str) -> list[tuple[int, int]]:
    offsets = tokenise_page(html).clues.get("marked")
    return [(offsets.start, offsets.stop)] if offsets else []


def _count_tokens(batches: Batches):
    article_counts = Counter()
    total_counts = Counter()
    for page in (page for batch in batches for page in batch.to_pylist()):
        tokens, hints = tokenise_page(page["html"])
        for token in tokens:
            in_article = page["content_start"] <= token.offset < page["content_end"]
            for hint, offsets in hints.items():
                context = (
                    hint,
                    token.offset in offsets,
                    _get_token_kind(token.feature),
                )
                total_counts[context] += token.size
                article_counts[context] += token.size * in_article
    if total_counts:
        rows = [
            (*context, article_counts[context], count)
            for context, count in total_counts.items()
        ]
        yield dict(
            zip(
                ("clue", "within", "kind", "inside", "total"),
                zip(*rows, strict=True),
                strict=True,
            )
        )
