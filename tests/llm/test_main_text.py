"""Tests for HTML block splitting, LSTM gradients and main text extraction on unseen layouts."""

import html
import re
from collections import Counter

import numpy as np
import pytest

from dealhouse.llm.html_blocks import split_blocks
from dealhouse.llm.html_layouts import generate_synthetic_pages
from dealhouse.llm.lstm import SequenceLabeller
from dealhouse.llm.main_text import (
    extract_main_text,
    generate_synthetic_examples,
    train_labeller,
)
from dealhouse.llm.tables import read_table
from tests.llm.corpora import collect_row_counts, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST = generate_text(45, 1)
SECOND = generate_text(30, 2)
ARTICLE_HTML = f"<h1>Tide &amp; time</h1><p>{FIRST}<p>{SECOND}</p>"
NAV_LINKS_HTML = "<ul><li><a href='/'>Start</a><li><a href='/w'>World</a><li><a href='/s'>Sport</a></ul>"
# The pages and reader comments are synthetic test data.
LAYOUTS = [
    f"<header><h1>Gull</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article></main><footer>Imprint</footer>",
    f"<div id=topMenu>{NAV_LINKS_HTML}</div><div class='post-body'>{ARTICLE_HTML}</div><div id=comments><p>{generate_text(60, 3)}</div>",
    f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>&copy; 2020 Daily Gull, all rights reserved</div>",
    f"<article>{ARTICLE_HTML}<aside><p>{generate_text(40, 4)}</aside><div class='ad-slot'>Cheap boats</div></article>",
    f"<div class=cookie-bar><p>{generate_text(25, 5)}</div><main>{ARTICLE_HTML}<form><label>Mail<button>Send</button></form></main>",
    f"<body class=with-sidebar><article>{ARTICLE_HTML}<section class=comments><article><p>{generate_text(50, 6)}</section></article>",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return train_labeller(
        generate_synthetic_examples(read_table(spark, sample_dir, "pages"))
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        ("<p>un<b>bro</b>ken \n  text<br>line</p>tail", ["unbroken text line", "tail"]),
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- c -->x<svg><text>y</text></svg>",
            ["x"],
        ),
        ("<p><b>open<p>next</i></div><li>a<li>b", ["open", "next", "a", "b"]),
        ("&lt;b&gt; &#233;&#x41;&nbsp;&amp;amp; 1 < 2", ["<b> éA &amp; 1 < 2"]),
        ("<![if odd]>a<div hidden><p>b</div><b><p>c</b>d</p>", ["a", "cd"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_markup_is_split_into_clean_blocks(markup, blocks):
    assert [block.text for block in split_blocks(markup, {})] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 0, 5])
    network = SequenceLabeller(4, width=3, hidden=2, dtype=np.float64)
    features = rng.normal(size=(9, 4)) * 5
    labels = rng.integers(2, size=9)

    def compute_loss():
        scores = network.scores(network.embed(features), lengths)
        return np.mean(np.logaddexp(0, scores) - labels * scores)

    for name, gradient in network.gradients(features, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            baseline_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-7
            )
            network.weights[name][index] -= 1e-7


def test_scores_use_bidirectional_context_within_sequence_boundaries():
    network = SequenceLabeller(4)
    features = np.random.default_rng(0).normal(size=(7, 4)).astype(np.float32)
    before = network.scores(network.embed(features), np.array([2, 3, 2]))
    features[3] += 5
    after = network.scores(network.embed(features), np.array([2, 3, 2]))
    assert (before != after).tolist() == [False, False, True, True, True, False, False]


def test_extracts_article_from_handwritten_layouts(labeller):
    assert labeller.main_texts(LAYOUTS) == [f"Tide & time {FIRST} {SECOND}"] * len(
        LAYOUTS
    )


def test_exact_match_rate_is_high_on_unseen_synthetic_pages(labeller):
    pages, blocks = zip(
        *generate_synthetic_pages(generate_text(20_000, 7).split(), 400, seed=1)
    )
    assert (
        np.mean(
            [
                text == " ".join(main_blocks)
                for text, main_blocks in zip(labeller.main_texts(pages), blocks)
            ]
        )
        > 0.9
    )


def test_extracts_exact_article_from_every_sample_page(spark, large_dir, labeller):
    pages = read_table(spark, large_dir, "pages")
    articles = {
        row.page_id: re.search("(?s)<article>.*</article>", row.html)[0]
        for row in pages.collect()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        for page_id, markup in articles.items()
    }
    assert (
        dict(
            collect_row_counts(
                extract_main_text(pages, labeller), "page_id", "text"
            ).keys()
        )
        == expected
    )


def test_returns_one_row_per_edge_case_page(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{SECOND}' * 5000}</article>"
    cases = [
        (None, None, None, ""),
        (1, "a", "", ""),
        (2, "b", f"<nav>{NAV_LINKS_HTML}", ""),
    ]
    cases += [(2, None, "<p>é\U0001f4c8", "é\U0001f4c8")] * 2 + [
        (3, "c", long_page, " ".join([SECOND] * 5000))
    ]
    pages = spark.createDataFrame([case[:3] for case in cases], PAGES_SCHEMA).coalesce(
        2
    )
    pages = pages.selectExpr("*", "1 AS text", "2 AS draw")
    assert collect_row_counts(extract_main_text(pages, labeller), "*") == Counter(
        (*case[:2], case[3], len(case[3])) for case in cases
    )
    assert extract_main_text(pages.filter("false"), labeller).collect() == []
    assert (
        len(generate_synthetic_examples(pages, 5))
        == len(generate_synthetic_examples(pages.filter("false"), 5))
        == 5
    )
