"""Tests for HTML main-text extraction. All pages and reader comments are synthetic."""

import html
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from peneira.llm import html_extraction, queries
from peneira.llm.html_extraction import cluster_threshold, extract, main_text, smoothed
from peneira.llm.html_lines import LineReader
from tests.llm.corpora import generate_words, table
from tests.support import assert_column_results, assert_rows, create_df

ONE, TWO, THREE, NOISE = (
    " ".join(generate_words(seed, length))
    for seed, length in enumerate((60, 90, 40, 25))
)
PARAGRAPHS = f"<p>{ONE}</p><p>No.</p><p>{TWO}</p><h2>More</h2><p>{THREE}</p><p>End.</p>"
ARTICLE = f"<h1>Title</h1>{PARAGRAPHS}"
EXPECTED = ["Title", ONE, "No.", TWO, "More", THREE, "End."]
MENU = "<ul>" + '<li><a href="/x">Some section</a></li>' * 6 + "</ul>"
REPLY = f"<div><div><a href=u><b>reader</b></a> <i>today</i></div><p>{NOISE}</p><div><a href=r>Reply</a></div></div>"

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav>{MENU}</nav><main><article>{ARTICLE}</article>
        <section id="comments">{REPLY * 30}</section></main>
        <aside><p>{NOISE * 20}</p></aside><footer>{NOISE}</footer>""",
    "class names": f"""<div class="cookie-banner">{NOISE}</div><div class="wrap has-sidebar">
        <div class="post">{ARTICLE}</div>
        <div class="sideBar"><p>{NOISE * 20}</p></div></div><div id="footer">{NOISE}</div>""",
    "no hints": f"""<div>{NOISE}</div><div>{MENU}</div><div><div>{ARTICLE}</div><div>{REPLY * 8}</div></div>
        <div>{MENU}<div>{NOISE}</div></div>""",
    "long thread, no hints": f"""<div>{MENU}</div><div><div><h2>Title</h2>{PARAGRAPHS}</div>
        <div><h2>Replies</h2>{REPLY * 60}</div></div>""",
    "flat": f"""<div>Site name</div>{MENU}{ARTICLE}{MENU}<div>Made by us</div>""",
    "table": f"""<table><tr><td>Site name<tr><td>{MENU}<td><h1>Title</h1>{"<br><br>".join(EXPECTED[1:])}
        <tr><td>{NOISE}</table>""",
    "divs for paragraphs": f"""<div>{MENU}</div><div><h1>Title</h1>
        {"".join(f"<div>{line}</div>" for line in EXPECTED[1:])}</div><div>{NOISE}</div>""",
    "all in a form": f"""<form><div>{MENU}</div><div>{ARTICLE}</div><div>{NOISE}</div></form>""",
    "headline apart": f"""<div>{MENU}</div><div><h1>Title</h1><div>{PARAGRAPHS}</div></div><div>{NOISE}</div>""",
    "sections": f"""{MENU}<div><h1>Title</h1><section><p>{ONE}<p>No.<p>{TWO}</section>
        <section><h2>More</h2><p>{THREE}<p>End.</section></div><div>{NOISE}</div>""",
    "chrome within": f"""<article><header><h1>Title</h1><div>By someone</div></header>
        <p>{ONE}<div class="ad">{NOISE}</div>
        <p>No.<script>let x = "</p>";</script><p>{TWO}<p hidden>secret<h2>More</h2><form><label>Your name</label></form>
        <p>{THREE}<span style="display: none">unseen</span><p>End.{MENU}<footer>{NOISE}</footer></article>""",
    "teasers": f"""<div><article><h2>Other</h2><p>{NOISE}</p></article></div><article>{ARTICLE}</article>""",
    "teaser with a headline": f"""<article><h1>Other</h1></article><div>{ARTICLE}</div>""",
    "teaser with a headline and text": f"""<div>{ARTICLE}</div><article><h1>Other</h1><p>{NOISE}</p></article>""",
    "introduction apart": f"""<div><div class=intro><h1>Title</h1><p>{ONE}<p>No.</div>
        <div class=text><p>{TWO}<h2>More</h2><p>{THREE}<p>End.</div></div>""",
    "several boxes and a thread": f"""<div><div class=intro><h1>Title</h1><p>{ONE}<p>No.<p>{TWO}</div>
        <div class=ad>{NOISE}</div><h2>More</h2><div class=rest><p>{THREE}<p>End.</div><div>{REPLY * 8}</div></div>""",
    "text loose beside its introduction": f"""<div><div class=intro><h1>Title</h1><p>{ONE}</div>
        {"<br>".join(EXPECTED[2:])}</div>""",
    "sections named like chrome": f"""<article><h1>Title</h1><section id="side-effects"><p>{ONE}</section>
        <section id="related-work"><p>No.</section><p>{TWO}</p>
        <section id="social-impact"><h2 id="cookies">More</h2><p>{THREE}<p>End.</section></article>""",
    "paywalled body": f"""{MENU}<article><h1>Title</h1>
        <div class="article-body paywall">{PARAGRAPHS}</div></article>""",
    "frame named after its sidebar": f"""{MENU}<h1>Title</h1><div class="content-sidebar-wrap"><div>{PARAGRAPHS}</div>
        <div class="sidebar"><p>{NOISE}</p></div></div><div>{NOISE}</div>""",
    "title far above": f"""{MENU}<h1>Title</h1>{"<div><i></i><b>x</b></div>" * 9}<div>{PARAGRAPHS}</div>""",
    "long notices around a flat story": f"""<div class="cookie-notice"><p>{NOISE * 3}</p></div>{ARTICLE}
        <div class="footer"><p>{NOISE * 3}</p></div>""",
    "a huge sidebar": f"""<article>{ARTICLE}</article><div class="sidebar">{f"<p>{NOISE * 4}</p>" * 100}</div>""",
    "notices set as prose": f"""<article><h1>Title</h1><p>{ONE}<div class="ad-slot"><p>{NOISE}</div><p>No.<p>{TWO}
        <div class="newsletter"><h3>Sign up</h3><p>Our best stories, every week.</div><h2>More</h2><p>{THREE}<p>End.""",
    "first paragraph in the header": f"""<article><header><h1>Title</h1><div>By someone</div><p>{ONE}</p></header>
        <p>No.<div class="ad-leaderboard"><p>Buy now</div><p>{TWO}<h2>More</h2><p>{THREE}<p>End.</article>""",
    "a lone line before a flat story": f"""{MENU}<p><small><i>{NOISE}</i></small></p>{MENU}{ARTICLE}{MENU}""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Tab</title><style>p {}</style></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract(page).split("\n") == EXPECTED


@pytest.mark.parametrize(
    "frame",
    ['<article class="post comments-open">{}</article>', "<form><div>{}</div></form>"],
)
def test_extracts_article_with_h2_title_in_ambiguous_container(frame):
    assert (
        extract(
            MENU + frame.format(f"<h2>Title</h2>{PARAGRAPHS}") + "<div>By us</div>"
        ).split("\n")
        == EXPECTED
    )


@pytest.mark.parametrize(
    "name",
    ["ad", "comments", "footer", "header", "menu", "paywall", "share", "sidebar"],
)
def test_keeps_dense_text_regardless_of_class_name(name):
    pages = [
        f'{MENU}<div class="{name}">{ARTICLE}</div>',
        f'{MENU}<h1>Title</h1><div id="{name}">{PARAGRAPHS}</div>',
        f'<article>{ARTICLE.replace(f"<p>{TWO}</p>", f"<div class={name}><p>{TWO}</p></div>")}</article>',
    ]
    split_article = ARTICLE.replace("<p>No.", f"<div class={name}><p>No.") + "</div>"
    pages += [
        f"{MENU}<{tag}>{split_article}</{tag}>" for tag in ("article", "main", "div")
    ]
    assert [extract(page).split("\n") for page in pages] == [EXPECTED] * len(pages)


COMMENTS = {
    "linked name": "<div><div><a href=u>reader {n}</a> <time>today</time></div>{text}</div>",
    "bold name": "<li><p><b>reader {n}</b></p>{text}</li>",
    "small heading": "<section><h4>reader {n}</h4>{text}</section>",
    "plain name": "<div><p>reader {n}</p>{text}</div>",
    "no boxes": "<h4>reader {n}</h4>{text}",
    "plain credit": "<div><p>reader {n} wrote:</p>{text}</div>",
    "signed below": "<article>{text}<div>reader {n}, who lives far away and has such a very long name</div></article>",
}


@pytest.mark.parametrize("comment", COMMENTS)
@pytest.mark.parametrize(
    "lengths", [(1, 1), (5, 5), (4, 4, 4), (1, 1, 40, 1, 1, 1), (6,) * 50]
)
def test_excludes_comment_threads_of_any_size(comment, lengths):
    thread = "".join(
        COMMENTS[comment].format(n=n, text=f"<p>{NOISE * 2}</p>" * k)
        for n, k in enumerate(lengths)
    )
    for page in (
        "<main><article>{}</article>{}</main>",
        "<div><div>{}</div><div><h2>Your views</h2>{}</div></div>",
    ):
        assert extract(MENU + page.format(ARTICLE, thread)).split("\n") == EXPECTED


def test_excludes_anonymous_single_and_in_article_comments():
    text = f"<p>{NOISE * 9}</p>"
    pages = [
        f"<article>{ARTICLE}</article><div>{f'<div>{text}</div>' * 2}</div>",
        f"<article>{ARTICLE}</article><div><div><b>ana</b></div>{text}</div>",
        f"<article>{ARTICLE}{REPLY * 2}</article>",
        f"<article>{ARTICLE}<section id=comments><h3>1 comment</h3>{text}</section></article>",
    ]
    assert [extract(page).split("\n") for page in pages] == [EXPECTED] * len(pages)


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("signature", ["", "<h3>ana</h3>"])
@pytest.mark.parametrize("length", [1, 5, 80])
def test_excludes_single_comment_of_any_length_after_complete_article(
    tag, signature, length
):
    comment = f"<div>{signature}{f'<p>{NOISE * 3}</p>' * length}</div>"
    for suffix in (comment, f"<div>{comment}</div>{MENU}"):
        assert (
            extract(f"{MENU}<{tag}>{ARTICLE}</{tag}>{suffix}").split("\n") == EXPECTED
        )


@pytest.mark.parametrize("n_comments", [2, 50])
@pytest.mark.parametrize(
    ("page", "comment"),
    [
        ("<div>{story}</div>{thread}", "<div><h3>ana_9{n}</h3>{text}</div>"),
        (
            "<div>{story}</div><div>{thread}</div>",
            "<div><h3>Guest {n}</h3>{text}</div>",
        ),
        (
            "<div>{story}</div><div>{thread}</div>",
            "<div><h3>Ana de Lima</h3><i>3 de maio de 2024</i>{text}</div>",
        ),
        (
            "<div>{story}</div><div>{thread}<form><p><textarea></textarea></form></div>",
            "<div>{text}</div>",
        ),
        (
            "<article>{story}<section>{thread}</section></article>",
            "<article><header>Ana</header>{text}</article>",
        ),
        (
            "<main>{story}<div>{thread}</div></main>",
            "<div><div><b>@ana</b> <time>2024-01-02</time></div>{text}</div>",
        ),
        (
            "<div>{story}<ol>{thread}</ol></div>",
            "<li><p>Ana Lima on May 3rd, 2024 at 9:15 pm</p>{text}</li>",
        ),
    ],
)
def test_detects_comment_threads_by_byline_or_reply_form(page, comment, n_comments):
    thread = "".join(
        comment.format(n=n, text=f"<p>{NOISE * 2}</p>" * (1 + n % 7))
        for n in range(n_comments)
    )
    assert (
        extract(MENU + page.format(story=ARTICLE, thread=thread)).split("\n")
        == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "section"),
    [
        ("<div>{story}</div><div>{rest}</div>", "<div><h3>Ana Lima</h3>{text}</div>"),
        ("<div>{story}</div><div>{rest}</div>", "<div><h3>to_json</h3>{text}</div>"),
        (
            "<div>{story}</div><div>{rest}</div>",
            "<div><h3>May 3, 2024</h3>{text}</div>",
        ),
        (
            "<div>{story}</div><div>{rest}</div>",
            "<div><h3>Version 1.2</h3><time>2024-01-02</time>{text}</div>",
        ),
        (
            "<div>{story}</div><div>{rest}<textarea></textarea></div>",
            "<div><h2>Next</h2>{text}</div>",
        ),
        (
            "<div>{story}</div><div class=body>{rest}<textarea></textarea></div>",
            "<div>{text}</div>",
        ),
        ("<div>{story}</div>{rest}<textarea></textarea>", "<div>{text}</div>"),
        (
            "<article>{story}{rest}</article>",
            "<article><header><time>10:15</time></header>{text}</article>",
        ),
        (
            "<article>{story}{rest}</article>",
            "<article><h2>Lisbon</h2>{text}</article>",
        ),
        (
            "<article>{story}{rest}</article>",
            "<div><div><b>Launch</b> 3 May 2024</div>{text}</div>",
        ),
        (
            "<article>{story}{rest}</article>",
            "<div><h3>Opening Night</h3><p>3 May 2024, 20:00</p>{text}</div>",
        ),
    ],
)
def test_sections_with_names_or_dates_are_not_treated_as_comments(page, section):
    sections = section.format(text=f"<p>{TWO}</p>") * 3
    assert extract(MENU + page.format(story=ARTICLE, rest=sections)).count(TWO) == 4


def test_keeps_text_that_continues_after_article_element():
    assert (
        extract(
            f"<article>{ARTICLE.replace('<p>No.', '</article><div><p>No.')}</div>"
        ).split("\n")
        == EXPECTED
    )
    for template in (
        "<h2>Next</h2><div>{}</div>",
        "<article>{}</article>",
        "<div class=content><div>{}</div></div>",
    ):
        continuation = template.format(f"<p>{TWO}</p>" * 3)
        assert (
            extract(f"<article>{ARTICLE}</article><div>{continuation}</div>").count(TWO)
            == 4
        )


def test_repeated_article_sections_are_not_treated_as_comments():
    steps = "".join(
        f"<div><div><b>Step {n}</b></div><p>{TWO}</p></div>" for n in range(3)
    )
    expected = ["Title", ONE, *(line for n in range(3) for line in (f"Step {n}", TWO))]
    assert (
        extract(f"<article><h1>Title</h1><p>{ONE}</p>{steps}</article>").split("\n")
        == expected
    )
    commentary = f"<section id=comments><h2>Comments</h2><p>{TWO}</p></section><h4>More</h4><p>{TWO}</p>"
    page = f"<article><div><h1>Title</h1><p>{ONE}</p></div>{commentary}<h4>More</h4><p>{TWO}</p></article>"
    assert extract(page).split("\n") == [
        "Title",
        ONE,
        "Comments",
        TWO,
        "More",
        TWO,
        "More",
        TWO,
    ]
    sections = steps.replace("<div><b>", "<h2>").replace("</b></div>", "</h2>")
    assert (
        extract(f"<div><h1>Title</h1><p>{ONE}</p></div><div>{sections}</div>").split(
            "\n"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("step", "switched_off", "layout"),
    [
        ("smoothed", lambda ratios, sigma: ratios, "a lone line before a flat story"),
        ("cluster_threshold", lambda values: 0, "a lone line before a flat story"),
        ("cluster_threshold", lambda values: 0, "notices set as prose"),
    ],
)
def test_boilerplate_remains_without_smoothing_or_clustering(
    monkeypatch, step, switched_off, layout
):
    monkeypatch.setattr(html_extraction, step, switched_off)
    assert NOISE in extract(LAYOUTS[layout])


def test_line_reader_counts_tags_since_previous_line():
    reader = LineReader()
    reader.read(
        "<div><p>one <b>two</b></p></div><ul><li><a href=x>three</a> four</li></ul>"
    )
    line_stats = [(line.text, line.tags, line.link_chars) for line in reader.lines]
    assert line_stats == [("one two", 5, 0), ("three four", 6, 5)]


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=30),
    st.sampled_from([0.5, 1.0, 2.5]),
)
def test_smoothing_and_clustering_match_brute_force(ratios, sigma):
    offsets = range(-math.ceil(3 * sigma), math.ceil(3 * sigma) + 1)
    kernel = {offset: math.exp(-(offset**2) / (2 * sigma**2)) for offset in offsets}
    convolved = [
        sum(ratio * kernel.get(j - i, 0) for j, ratio in enumerate(ratios))
        for i in range(len(ratios))
    ]
    assert smoothed(np.array(ratios, float), sigma) * sum(
        kernel.values()
    ) == pytest.approx(convolved)

    def squared_error(threshold):
        upper = [ratio for ratio in ratios if ratio >= threshold]
        return sum(
            (ratio - (ratio >= threshold) * sum(upper) / len(upper)) ** 2
            for ratio in ratios
        )

    assert squared_error(cluster_threshold(np.array(ratios, float))) == pytest.approx(
        min(map(squared_error, ratios))
    )


def test_smoothing_keeps_short_line_in_dense_region_and_drops_isolated_line():
    density = smoothed(np.array([0, 0, 3, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0], float), 1.0)
    assert np.flatnonzero(density >= cluster_threshold(density)).tolist() == [
        6,
        7,
        8,
        9,
        10,
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><p> a&amp;b &lt;p&gt;\n\t&#233;&eacute; un<b>broken</b> <a href=x>link</a>
        <![odd]>text<!-- no --><ul><li>x<li><i>y</ul><table><tr><td>1<td>2</table><p>cut off <a href="""
    assert extract(page) == "a&b <p> éé unbroken link text\nx\ny\n1\n2\ncut off"


MARKUP = "<p> </p> <div> </div> <li> <td> <tr> <b> </b> <a> </a> <br> <nav> <article> <header> <h1> <main> <svg> </svg>"
FRAGMENTS = [
    *MARKUP.split(),
    *"<![ <!-- <? < & &# ]> <script> <body> </body>".split(),
    "<p hidden>",
    "<a href>",
    "text ",
]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "&#" + "9" * 5_000 + ";"]), max_size=25).map(
        "".join
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(page):
    assert all(
        line == " ".join(line.split()) != "" for line in extract(page).splitlines()
    )


def test_handles_null_empty_deeply_nested_and_very_long_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{NOISE}</nav>{MENU}": "",
        "just text": "just text",
        "<div>" * 30_000 + ARTICLE: "\n".join(EXPECTED),
        f"<article>{PARAGRAPHS * 3_000}</article>": "\n".join(EXPECTED[1:] * 3_000),
    }
    assert_column_results(spark, main_text, expected)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    pages = create_df(
        spark, "page_id bigint, html string, text string", [(None, "<p>new", "old")] * 2
    )
    assert_rows(
        pages.withColumn("text", main_text("html")), [(None, "<p>new", "new")] * 2
    )
    assert pages.limit(0).select(main_text("html")).collect() == []


def test_query_returns_text_blocks_of_each_article_element(spark, medium_dir):
    def build_expected_row(row):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        return row["page_id"], row["url"], text, len(text)

    assert_rows(
        queries.html_extraction(spark, medium_dir),
        map(build_expected_row, table(medium_dir, "pages")),
    )
