import html
import random
import re
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from stridelake.llm import queries
from stridelake.llm.main_text import (
    DEFAULT_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from stridelake.llm.min_cut import solve_min_cut
from tests.llm.corpus import make_df, generate_text, collect_tuples

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

A, B, C = (generate_text(seed, 40) + "." for seed in "abc")
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>link {i}</a>" for i in range(6)) + "</ul>"

# Synthetic HTML pages, some deliberately malformed, paired with their expected main text.
CASES = {
    "furniture": (
        f"<header>{C}</header><nav>{LINKS}</nav><main><h1>Title</h1><p>{A}<div class='ad-slot'>{C}</div><p>{B}"
        f"<form><label>{C}</label></form></main><aside>{C}</aside><div id=cookieNotice>{C}</div><footer>{C}",
        f"Title {A} {B}",
    ),
    "no marks": (
        f"<body><div>{LINKS}</div><div><p>{A}<p>Yes.<div>{B}</div></div><div>{LINKS}</div>",
        f"{A} Yes. {B}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td><h2>Head</h2>{A}<br>{B}</table><div>(c) 2020</div>",
        f"Head {A} {B}",
    ),
    "short items": (
        f"<div>{LINKS}</div><div><p>{A}<ul><li>one<li>two</ul><p>{B}</div>",
        f"{A} one two {B}",
    ),
    "sections": (
        f"<div>{LINKS}</div><div><div><p>{A}<p>{B}</div><div><p>{C}</div></div>",
        f"{A} {B} {C}",
    ),
    "little text": ("<body>plain words", "plain words"),
    "mixed names": (
        f"<div class='post comments-open'><p>{A}<p>{B}</div><div class=post-comments>{C}",
        f"{A} {B}",
    ),
    "lone link stays": (
        f"<article><p>{A}<p><a href=x>see</a><p>{B}</p><div>{LINKS}</div></article>",
        f"{A} see {B}",
    ),
    "comments": (
        f"<article><p>{A}</article><section id=comments><article><p>{B} {C}</article></section>",
        A,
    ),
    "headline": (
        f"<article><header><h1>Title</h1><a href=x>Share</a></header><p>{A}</article>",
        f"Title {A}",
    ),
    "wrappers": (
        f"<form><div class='layout sidebar-left'><h1>Title</h1><p>{A}</div></form>",
        f"Title {A}",
    ),
    "unseen": (
        f"<title>{C}</title><style>p{{}}</style><article><script>'</p>{C}'</SCRIPT><!-- <p>{C} --><p hidden>{C}"
        f"<p style='display: none'>{C}<p title='a>b'>{A}",
        A,
    ),
    "inline": (
        "<article><p>a<b>b</b> &amp;lt; c&nbsp;\n d<br>1 < 2 &#128512;<td>e<td>f",
        "ab &lt; c d 1 < 2 😀 e f",
    ),
    "endless numbers": (f"<article><p>&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
    "cut off": (f'<article><p><b>{A}<p>{B}<a href="x', f"{A} {B}"),
    "only furniture": (f"<nav>{LINKS}</nav><footer>{C}</footer>", ""),
    "deep": ("<article>" + "<div><b>" * 20_000 + A + "</i>" * 20_000, A),
    "long": (
        "<article>" + "<p>Word.<p><a href=x>a</a>" * 10_000 + "<p>End.",
        "Word. a " * 10_000 + "End.",
    ),
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_block_classifier(queries.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("name", CASES)
def test_extracts_page_text_with_default_and_fitted_weights(name, fitted):
    page, expected = CASES[name]
    assert extract_page_text(page) == expected
    assert extract_page_text(page, fitted) == expected


@pytest.mark.parametrize("seed", range(30))
def test_min_cut_finds_minimum_cost_labelling(seed):
    rng = random.Random(seed)
    scores = [rng.randint(-9, 9) for _ in range(9)]
    edges = [
        (a, b, rng.randint(1, 5))
        for a, b in rng.choices(list(combinations(range(9), 2)), k=14)
    ]

    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        )

    assert compute_cost(solve_min_cut(scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=9))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", f"<p>{A}"),
        (3, "u", B),
        (3, "u", B),
    ]
    expected = [(1, "u", ""), (2, None, ""), (None, "u", A), (3, "u", B), (3, "u", B)]
    assert Counter(
        collect_tuples(extract_main_text(make_df(spark, rows, PAGES)))
    ) == Counter(expected)
    empty_df = make_df(spark, [], PAGES)
    assert (
        fit_block_classifier(empty_df) == DEFAULT_WEIGHTS
        and extract_main_text(empty_df).isEmpty()
    )


def test_page_texts_returns_article_text_for_every_sample_page(spark, sample_dir):
    expected = set()
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.add((page.page_id, page.url, text, len(text)))
    assert set(collect_tuples(queries.page_texts(spark, sample_dir))) == expected
