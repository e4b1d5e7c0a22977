"""Tests for leaf block parsing, the LSTM and main-text extraction. All pages and reader comments are synthetic."""

import html
import re
import time

import numpy as np
import pytest

from orderloom.llm.html_blocks import extract_leaf_blocks, trait_mask
from orderloom.llm.html_extraction import train_extractor
from orderloom.llm.lstm import UNKNOWN, BiLstm
from orderloom.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_column,
)

FIRST, SECOND, COMMENT = (f"{TextGenerator(seed).text(45)}." for seed in range(3))
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Contact</a></ul>"
LAYOUTS = {
    "elements": f"""<header><h1>The Daily</h1>{LINKS}</header><main><article><header><h1>A head line</h1></header>
        <p>{FIRST}<aside><p>Read this too, it is good.</p></aside><div class="ad-slot">Buy now and save.</div>
        <p>{SECOND}</p><section id="comments"><article><p>{COMMENT}</p></article></section></article></main>
        <form><label>Your mail</label><button>Send</button></form><footer>&copy; Nobody</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">We use cookies on this site.</div>
        <div id="top-menu">{LINKS}</div><div class="post entry-content"><h1>A head line</h1><p>{FIRST}</p>
        <p>{SECOND}</p></div><div class="comment-list"><p>{COMMENT}</p></div><div class="site-footer">Imprint</div>""",
    "no marks": f"""<div>{LINKS}</div><div><h1>A head line</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div>{LINKS}</div><div>All rights reserved</div>""",
    "unmarked comments": f"""<div><p>This site uses cookies to count its visitors.</p></div><div>{LINKS}</div>
        <div><h1>A head line</h1><p>{FIRST}</p><p>{SECOND}</p></div>
        <div><h3>Two replies</h3><div><b>Sam</b><p>{COMMENT}</p></div><div><b>Kim</b><p>Well said.</p></div></div>""",
    "one big form": f"<form><nav>{LINKS}</nav><main><h1>A head line</h1><p>{FIRST}<p>{SECOND}</main></form>",
}


@pytest.fixture(scope="module")
def extractor(spark, samples):
    return train_extractor(read_table(spark, str(samples / "sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p>un<b>bro</b>ken<br>line &amp;lt; &#233;&nbsp;\n x<p> </p>tail",
            ["unbroken line &lt; é x", "tail"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><STYLE>p{}</style ><!-- <p>no --><svg/>seen',
            ["seen"],
        ),
        (
            '<div title="a>b" class=x>1 < 2 <3</div></span></div><p>cut <a href="',
            ["1 < 2 <3", "cut"],
        ),
        ("<td>a<td>b<tr><li>c<hr>d<script>never closed", ["a", "b", "c", "d"]),
    ],
)
def test_splits_markup_into_plain_text_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


def test_dom_paths_handle_missing_end_tags():
    blocks = extract_leaf_blocks(
        '<nav><ul><li><a href=x>a</a><li>b</nav><p class="ad">c<p>d'
    )
    menu_mask = trait_mask("nav", "ul", "li")
    ad_mask = trait_mask("p", ".advert")
    assert [block[1:3] for block in blocks] == [
        (menu_mask, 1),
        (menu_mask, 0),
        (ad_mask, 0),
        (trait_mask("p"), 0),
    ]
    assert [(block.depth, block.shared) for block in blocks] == [
        (4, 0),
        (4, 3),
        (2, 1),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<svg ", "<div>", "</div>x", "&"],
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_leaf_blocks(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm(inputs=3, units=2, dtype=np.float64)
    sequences = [rng.normal(size=(n, 3)) for n in (4, 2)]
    labels = [np.array([1, 0, UNKNOWN, 1]), np.array([0, 1])]
    _, gradients = network.loss_and_gradients(sequences, labels)
    for name, weights in network.weights.items():
        for index in np.ndindex(weights.shape):
            losses = []
            for step in (1e-5, -2e-5, 1e-5):
                weights[index] += step
                losses.append(network.loss_and_gradients(sequences, labels)[0])
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-8
            )


def test_lstm_uses_bidirectional_context_and_ignores_padding():
    def make_span_example(length, start, stop):
        positions = np.arange(length)
        return np.column_stack([positions == start, positions == stop]), (
            start < positions
        ) & (positions < stop)

    generator = TextGenerator(1)
    examples = [
        make_span_example(generator.randint(6, 14), *generator.sample(range(6), 2))
        for _ in range(400)
    ]
    network = BiLstm(inputs=2, units=8).fit(*zip(*examples), epochs=25, rate=0.05)
    (short_sequence, expected), (long_sequence, _) = make_span_example(
        7, 1, 5
    ), make_span_example(12, 4, 0)
    batched_scores, _ = network.predict([short_sequence, long_sequence])
    assert (batched_scores > 0.5).tolist() == expected.tolist()
    assert batched_scores == pytest.approx(
        network.predict([short_sequence])[0], abs=1e-5
    )


def test_extracts_article_from_unseen_layouts(spark, extractor):
    texts = collect_column(
        create_documents_df(spark, LAYOUTS.values()), extractor.extract("text")
    )
    assert dict(zip(LAYOUTS, texts)) == dict.fromkeys(
        LAYOUTS, f"A head line {FIRST} {SECOND}"
    )


def test_extracts_exact_article_text_from_unseen_pages(spark, extractor, samples):
    def get_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = (
        read_table(spark, str(samples / "sf0.1"), "pages")
        .select("html", extractor.extract("html"))
        .collect()
    )
    assert [text for _, text in pages] == [get_article_text(page) for page, _ in pages]


def test_handles_edge_case_and_very_long_pages(spark, extractor):
    paragraphs = [f"{TextGenerator(n).text(1 + n % 40)}." for n in range(3000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>Bye</footer>"
    texts = collect_column(
        create_documents_df(
            spark, [long_page, f"<nav>{LINKS}</nav>", *EDGE_CASE_TEXTS]
        ),
        extractor.extract("text"),
    )
    assert texts[:5] == [" ".join(paragraphs), "", "", "", ""] and None not in texts
