import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cofollow.llm.html_extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    fit_token_weights,
    extract_page_text,
)
from tests.llm.rows import TABLE_SCHEMAS, collect_by_id, generate_text

LAYOUTS = {
    "semantic": "<header><h1>{site}</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>{first}"
    "<aside>{advert}</aside>{rest}</article><section id='comments'>{comments}</section></main><footer>{foot}</footer>",
    "named": "<div class='topbar'>{site}</div><div class='menu'>{menu}</div><div class='wrap has-sidebar'>"
    "<div class='post'><h1>{title}</h1>{first}<div class='ad-slot'>{advert}</div>{rest}</div>"
    "<div class='comment-list'>{comments}</div></div><div class='cookieNotice'>{foot}</div>",
    "nameless": "<div class='x1'>{site}</div><div class='x2'>{menu}</div><div class='x3'><div class='x4'>"
    "<h1>{title}</h1>{first}<div><a href='/buy'>{advert}</a></div>{rest}</div><div class='x5'>{comments}</div></div>"
    "<div>{foot}</div>",
    "comments in main": "<div>{menu}</div><main><div><h1>{title}</h1>{first}{rest}</div><div>{comments}</div></main>",
    "in parts": "<div>{menu}</div><div><div><h1>{title}</h1></div><div>{first}</div><div>{rest}</div></div>"
    "<div>{comments}</div>",
    "site title": "<div><div><h1>{site}</h1>{menu}</div><div><h2>{title}</h2>{first}{rest}</div><p>{foot}</p></div>",
    "flat": "{menu}<div>{advert}</div><h1>{title}</h1>{first}{rest}<hr><div>{comments}</div><div>{foot}</div>",
    "table": "<form><table><tr><td>{site}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{foot}</table></form>",
}


def make_page(layout, seed):
    """Return a synthetic HTML page and its expected article text."""
    rng = random.Random(seed)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title = random_text(3, 8)
    paragraphs = [
        random_text(40, 90),
        *(random_text(1, 90) for _ in range(rng.randint(1, 6))),
    ]
    body = LAYOUTS[layout].format(
        site=random_text(1, 3),
        menu="<ul>"
        + "".join(f"<li><a href='/{i}'>{random_text(1, 2)}</a>" for i in range(6))
        + "</ul>",
        title=title,
        first=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:]),
        advert=random_text(5, 20),
        comments="".join(
            f"<div><b>{random_text(1, 1)}</b><p>{random_text(5, 60)}</p></div>"
            for _ in range(4)
        ),
        foot=random_text(5, 20),
    )
    head = f"<head><title>{title}</title><script>var end = '</p>';</script></head>"
    return f"<!DOCTYPE html><html>{head}<body>{body}</body></html>", " ".join(
        [title, *paragraphs]
    )


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    subarray_sums = (
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_max_subarray(scores)]) == max(subarray_sums)


def test_weights_fitted_on_semantic_markup_generalize_to_unseen_layouts(spark):
    train_rows = [(seed, None, make_page("semantic", seed)[0]) for seed in range(40)]
    weights = fit_token_weights(
        label_by_markup(spark.createDataFrame(train_rows, TABLE_SCHEMAS["pages"]))
    )
    assert all(
        (weight < 0) == kind.startswith("<")
        for (_, _, kind), weight in weights.learned.items()
    )
    held_out = dict(
        enumerate(
            make_page(layout, seed) for layout in LAYOUTS for seed in range(100, 115)
        )
    )
    pages_df = spark.createDataFrame(
        [(key, None, html) for key, (html, _) in held_out.items()],
        TABLE_SCHEMAS["pages"],
    )
    extracted = collect_by_id(extract_main_text(pages_df, weights))
    assert {key: row.text for key, row in extracted.items()} == {
        key: text for key, (_, text) in held_out.items()
    }


def test_learns_content_boundary_from_manual_labels(spark):
    article = generate_text(1, 50)
    signature = generate_text(2, 15)
    html = f"<p>{article}</p><hr><p>{signature}</p>"
    rows = [(html, 0, html.index("<hr>"))] * 200 + [(None, 0, 1), (html, None, None)]
    fitted_weights = fit_token_weights(
        spark.createDataFrame(rows, "html string, content_start int, content_end int")
    )
    assert extract_page_text(html, TokenWeights()) == f"{article} {signature}"
    assert extract_page_text(html, fitted_weights) == article


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>Us</footer>", ""),
        ("no markup,\n 1 < 2", "no markup, 1 < 2"),
        ("<article><p>&lt;b&gt; &amp;amp; &#233;&#x1F600;</article>", "<b> &amp; é😀"),
        ("<ARTICLE><p>un<b>broken</b><br>line<P>next</ARTICLE>", "unbroken line next"),
        (
            "<article>a<!-- <p>b --> <img alt='x > y'>c<style>p{}</style></article>",
            "a c",
        ),
        (
            "<article><header><h1>Title</h1></header><p class=ad>Buy<p>Text<footer>Tags</footer>",
            "Title Text",
        ),
        ("<article><p>Hi.</article><div><p>" + "longer but outside " * 50, "Hi."),
        ("<main><p>Shown<p hidden>not<p style='display: none'>nor<p>too", "Shown too"),
        ("<article>cut off <script>var a", "cut off"),
        ("<article>cut off <a href='", "cut off"),
        ("<article>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_handles_markup_edge_cases(html, text):
    assert extract_page_text(html, TokenWeights()) == text


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > / = ' <p> </p> <li> <div> </div> <nav> <a> </a> <article> <h1> <!-- x &".split()
        )
    )
)
def test_handles_arbitrary_markup(fragments):
    assert "  " not in extract_page_text("".join(fragments), TokenWeights())


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page><div class=menu><a>Home</a></div><div>{}</div><div class=footer>Imprint</div></form>",
        "<div class='layout sidebar-right'><div>{}</div><div class=sidebar>Popular posts</div></div>",
        "<article class='post comments-open'>{}</article><div class=comments><p>Nice one</p></div>",
    ],
)
def test_extracts_untitled_article_from_boilerplate_like_wrapper(layout):
    paragraphs = [generate_text(1, 40), generate_text(2, 30)]
    html = layout.format("".join(f"<p>{paragraph}</p>" for paragraph in paragraphs))
    assert extract_page_text(html, TokenWeights()) == " ".join(paragraphs)


@pytest.mark.parametrize("name", ["comments", "sidebar", "footer"])
def test_boilerplate_only_page_returns_empty_text(name):
    assert (
        extract_page_text(
            f"<nav><a>Home</a></nav><div class={name}><p>{generate_text(1, 80)}</p></div>",
            TokenWeights(),
        )
        == ""
    )
