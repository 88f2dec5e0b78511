"""Test main text extraction on synthetic pages, held-out layouts and the sample crawl."""

import re
from html import unescape
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotlink.llm import extraction, queries
from ballotlink.llm.boosting import fit_trees
from ballotlink.llm.dom_features import DomForest
from ballotlink.llm.page_layouts import generate_training_pages
from tests.llm.samples import prose, add_conflicting_columns
from tests.support import assert_rows_equal, make_df, read_table_rows

ONE, TWO, THREE, CHATTER = (" ".join(prose(seed, 50).split()) for seed in range(4))
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
PAGES = {
    "landmarks": f"""<header><h1>Daily Bugle</h1><nav><ul>{MENU_HTML}</ul></nav></header>
        <div id=cookie-banner><p>We use cookies to improve your visit.</p><button>OK</button></div>
        <main><article><header><h1>A title</h1></header><p>{ONE}<div class="ad-slot">{CHATTER}</div>
        <p>{TWO}<aside>{CHATTER}</aside><p>{THREE}</article>
        <section id=comments><h2>Comments</h2><article class=comment><p>{CHATTER * 9}</article>
        <form><label>Your name</label><textarea>Write here</textarea></form></section></main>
        <footer><p>{CHATTER}</footer>""",
    "class names": f"""<div class=siteHeader>Daily Bugle</div>
        <div class=mainMenu><ul>{MENU_HTML}</ul></div>
        <div class=wrap><div class="post-body"><h2>A title</h2><div>{ONE}</div><div>{TWO}</div>
        <div>{THREE}</div></div><div class=sidebar><h3>About us</h3><p>{CHATTER}</div></div>
        <div class=user-comments><p>{CHATTER}<p>{CHATTER}</div><div id=footer>Imprint</div>""",
    "misleading names": f"""<nav>{MENU_HTML}</nav><article class="post tag-social has-comments">
        <h1>A title</h1><p>{ONE}<p>{TWO}</p><span class=ad>{CHATTER}</span><p>{THREE}</article>
        <div class=comments><p>{CHATTER}</div>""",
    "boxed paragraphs": f"""<div><div><ul>{MENU_HTML}</ul></div><div><div><h1>A title</h1></div>
        <div><div><p>{ONE}</div><div><p>{TWO}</div><div><p>{THREE}</div></div></div></div>""",
    "no hints": f"""<div><ul>{MENU_HTML}</ul></div><div><h1>A title</h1><p>{ONE}<p>{TWO}<p>{THREE}</div>
        <div><h3>Elsewhere</h3><ul>{MENU_HTML}</ul></div><div>&copy; Daily Bugle</div>""",
    "table": f"""<table><tr><td><ul>{MENU_HTML}</ul><td><h1>A title</h1>{ONE}<br><br>{TWO}<br>{THREE}
        </table><center>All rights reserved</center>""",
}


def extract_text_blocks(html):
    return [text for text in DomForest([html]).texts.to_pylist() if text]


def extract_main_texts(*pages):
    return extraction.main_texts(
        pa.array(pages), extraction.general_extractor()
    ).to_pylist()


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a <b>b</b>c\n\t d</p><p>e<br>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;lt; &#233;&#xE9;&eacute;&nbsp;x", ["<p> &lt; ééé x"]),
        ("&#" + "9" * 5000, ["\ufffd"]),
        ('<script>a = "</p><p>b"</script><STYLE>c</STYLE >d<!-- <p>e -->f', ["df"]),
        ('<p title="a > b" x=it\'s>1 < 2 <3</p>', ["1 < 2 <3"]),
        (
            "a<span hidden>b<span>c</span>d</span>e<div style='display: none'><p>f</div>",
            ["ae"],
        ),
        (
            "<p>a<svg/>b<select><option>c</select><button>d</button></p></div>e",
            ["ab", "e"],
        ),
        ("<title>a</title><p>b<script>c", ["b"]),
    ],
    ids=range(8),
)
def test_parses_html_into_visible_text_blocks(html, expected):
    assert extract_text_blocks(html) == expected


@pytest.mark.parametrize(
    "part", ["<div>", "<a href>", "</p>", "<", "<a b='", "<!--", "<x y=", "&"]
)
def test_parses_repeated_malformed_html_in_linear_time(part):
    assert extract_text_blocks("<p>first</p>" + part * 50_000)[0] == "first"


@settings(deadline=None)
@given(logits=st.lists(st.integers(-9, 9), min_size=9, max_size=9))
def test_decode_maximizes_score_without_orphaning_nodes(logits):
    forest = DomForest(["<div><p>a</p>b</div><p>c", "d"])
    masks = [np.array(mask) for mask in product([False, True], repeat=9)]
    best_score = max(
        mask @ logits for mask in masks if all(mask <= mask[forest.parent])
    )
    keep_mask = forest.decode(np.array(logits))
    assert (
        keep_mask <= keep_mask[forest.parent]
    ).all() and keep_mask @ logits == best_score


def test_boosted_trees_learn_xor_feature_interaction():
    features = np.random.default_rng(0).random((4, 4000))
    labels = (features[0] > 0.3) ^ (features[1] > 0.6)
    model = fit_trees(features[:, :3000], labels[:3000], n_trees=30, depth=3)
    assert ((model.logits(features[:, 3000:]) > 0) == labels[3000:]).mean() > 0.95


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_handwritten_layout(layout):
    assert extract_main_texts(PAGES[layout]) == [f"A title\n{ONE}\n{TWO}\n{THREE}"]


# Each case holds the HTML to insert between two article paragraphs and the text blocks it should add.
INSERTED_SECTIONS = {
    **{
        name: (
            f'<section id="{name}"><h2>Part two</h2><p>{TWO}</section>',
            ["Part two", TWO],
        )
        for name in ("discussion", "legal-history", "social-impact")
    },
    "bare section": (f'<section id="discussion"><p>{TWO}</p></section>', [TWO]),
    "side-effects": ('<h2 id="side-effects">Side effects</h2>', ["Side effects"]),
    "related-work": ('<h2 id="related-work">2. Related work</h2>', ["2. Related work"]),
    "id as heading": (
        f"<div id=oat-cookies><h3>Oat cookies</h3>{TWO}</div>",
        ["Oat cookies", TWO],
    ),
    "script": ("<script data-base=https://x.example/>track()</script>", []),
    "custom": (
        "<p>It fell <relative-time>today</relative-time>, too.",
        ["It fell today, too."],
    ),
    "advert": (
        '<p>It fell <span class="advert">Buy now</span> again.',
        ["It fell again."],
    ),
    "comment list": (
        f"<ol class=commentlist><li><p>{CHATTER}<li><p>{CHATTER}</ol>",
        [],
    ),
    "comment service": (f"<div id=disqus_thread><p>{CHATTER}</div>", []),
    "comment section": (
        f"<section id=comments><h2>Comments</h2><p>{CHATTER}</section>",
        [],
    ),
    "code": (
        "<div><code><span class=comment>/* a */</span> b()</code></div>",
        ["/* a */ b()"],
    ),
}


@pytest.mark.parametrize("case", INSERTED_SECTIONS)
def test_keeps_article_sections_regardless_of_id_or_class(case):
    markup, added_blocks = INSERTED_SECTIONS[case]
    page = f"<nav>{MENU_HTML}</nav><article><h1>A title</h1><p>{ONE}</p>{markup}<p>{THREE}</article>"
    assert extract_main_texts(page) == [
        "\n".join(["A title", ONE, *added_blocks, THREE])
    ]


def test_high_precision_and_recall_on_held_out_layouts():
    pages, texts = zip(
        *generate_training_pages(400, first_seed=extraction.NUM_SYNTHETIC_PAGES)
    )
    actual, expected = (
        {
            (page_idx, block)
            for page_idx, text in enumerate(page_texts)
            for block in text.splitlines()
        }
        for page_texts in (extract_main_texts(*pages), texts)
    )
    assert len(actual & expected) > 0.98 * max(len(actual), len(expected))


def test_learns_site_specific_layout_from_annotated_pages(spark):
    pages = [
        (f"<nav>{MENU_HTML}</nav><footer><p>{ONE} {n}</footer>", f"{ONE} {n}")
        for n in range(200)
    ]
    model = extraction.train_extractor(
        make_df(spark, "html string, text string", *pages[1:])
    )
    assert extraction.main_texts(pa.array([pages[0][0]]), model).to_pylist() == [
        pages[0][1]
    ]
    assert extract_main_texts(pages[0][0]) == [""]


def test_handles_edge_case_pages(spark):
    lines = [f"{ONE} {n}" for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
        ("No markup at all.", "No markup at all."),
        *[("<article><p>Hi</article>", "Hi")] * 2,
        (f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(lines)}", "\n".join(lines)),
    ]
    pages_df = make_df(
        spark, "page_id long, html string, wanted string", *[(None, *c) for c in cases]
    )
    result_df = extraction.with_main_text(
        add_conflicting_columns(pages_df).selectExpr("*", "1 AS text")
    )
    assert_rows_equal(result_df.selectExpr("text = wanted"), [(True,)] * len(cases))


def test_job_extracts_articles_from_sample_crawl(spark, medium_data):
    expected = []
    for page in read_table_rows(medium_data, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.page_texts(spark, medium_data), expected)


# Held-out pages, written after the model and its training layouts and never used to tune either.
UNSEEN_PAGES = {
    "manual": f"""<div class=topbar><ul>{MENU_HTML}</ul></div><div role=main>
        <section id=search-syntax><h1>Search syntax</h1><p>{ONE}</p>
        <section id=more-examples><h2>More examples</h2><p>{TWO}</p></section></section></div>
        <div class=footer>&copy; The authors</div>""",
    "blog": f"""<header id=masthead><ul>{MENU_HTML}</ul></header><div id=primary><article id=post-7>
        <h1 class=entry-title>Search syntax</h1><div class=entry-content><p>{ONE}
        <h2 id=more-examples>More examples</h2><p>{TWO}</p><div class=sharebox>{MENU_HTML}</div></div>
        </article><div class=commentarea><p>{CHATTER}<p>{THREE}</div></div>""",
    "components": f"""<site-header>{MENU_HTML}</site-header><main><h1>Search syntax</h1>
        <p>{ONE}</p><ad-slot><p>{CHATTER}</p></ad-slot><h3>More examples</h3><p>{TWO}</p></main>
        <cookie-notice><p>{THREE}</p></cookie-notice>""",
}


@pytest.mark.parametrize("page", UNSEEN_PAGES)
def test_extracts_article_from_unseen_page(page):
    assert extract_main_texts(UNSEEN_PAGES[page]) == [
        f"Search syntax\n{ONE}\nMore examples\n{TWO}"
    ]
