"""All test pages here, including their ads, comments and malformed markup, are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpus import prose, stored, table, with_conflicting_columns
from tests.support import physical_plan, collect_rows
from waybill.llm.main_text import (
    find_max_subarray,
    fit_weights,
    main_text,
    sample_weakly_labelled_pages,
)
from waybill.llm.queries import page_texts, read_table

PAGE_SCHEMA = pa.schema({"page_id": "int64", "html": "string", "main_text": "string"})

BOILERPLATE_HTML = """<html><head><title>Not this</title><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar comments-open"><header><h1>Site name</h1></header>
<div id="cookieNotice"><p>We use many cookies on this site.</p></div>
<div class="page with-sidebar"><{0}><h1>Hi</h1>
<div class="share"><a href="#">Share</a><a href="#">Post</a><a href="#">Mail</a></div>
<p><a href="/x?a>b">First</a> of   the
 <b>bo</b>ld &amp; caf&eacute; &#x1F4E6; words, 1 < 2<br>and more than these few.
<div class="ad">Buy now</div><!-- <p>hidden</p> --><p hidden>unseen</p>
<ul><li>One item<li>Two items</ul><p>The last paragraph also has enough words.</p></{0}>
<aside><p>Many words about other things stand in this sidebar.</p></aside></div>
<section id="comments"><article><p>{1}</p></article></section>
<form><label>Your name</label><input></form><footer>&copy; Somebody</footer>"""

ARTICLE_TEXT = (
    "Hi\n\nFirst of the bold & café 📦 words, 1 < 2 and more than these few.\n\n"
    "One item\n\nTwo items\n\nThe last paragraph also has enough words."
)


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_weights(
        sample_weakly_labelled_pages(read_table(spark, sample_dir, "pages"))
    )


def extract(spark, weights, pages):
    pages_df = with_conflicting_columns(table(spark, enumerate(pages), PAGE_SCHEMA))
    return [
        text for _, text in collect_rows(pages_df.select("page_id", main_text(weights)))
    ]


def test_max_subarray_matches_brute_force():
    rng = random.Random(6)
    for _ in range(200):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 14))]
        bounds = range(len(scores) + 1)
        assert sum(scores[slice(*find_max_subarray(scores))]) == max(
            sum(scores[start:stop]) for start in bounds for stop in bounds
        )
    assert find_max_subarray([2, -9, 2]) == (0, 1)


def test_query_extracts_each_sample_article(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        block_words = (
            html.unescape(re.sub(r"<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    result_df = page_texts(spark, sample_dir)
    assert physical_plan(result_df).count("page_text(") == 1
    assert "Exchange" not in physical_plan(result_df)
    assert collect_rows(result_df) == sorted(
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in stored(sample_dir, "pages", "page_id", "url", "html")
    )


def test_only_word_tokens_have_positive_weights(weights):
    assert all(
        (weight > 0) == kind.endswith("word") for (_, kind), weight in weights.items()
    )


def test_removes_boilerplate_with_or_without_semantic_tags(spark, weights):
    pages = [
        BOILERPLATE_HTML.format(tag, "Long comment. " * 300)
        for tag in ("article", "main", "div")
    ]
    assert extract(spark, weights, pages) == [ARTICLE_TEXT] * 3


def test_keeps_short_first_and_last_blocks_of_article_with_nested_containers(
    spark, weights
):
    body = "<div><div><p>Many more words stand in the middle of this made-up article.</div></div>"
    page = f"<article><header><h1>Hi</h1></header>{body}<section><p>Bye</p></section></article>"
    (text,) = extract(
        spark, weights, [f"<div><p>Before</p></div>{page}<p>And after it</p>"]
    )
    assert text.startswith("Hi\n\nMany") and text.endswith("article.\n\nBye")


def test_extracts_article_from_boilerplate_like_wrapper(spark, weights):
    body = (
        "<header><h1>Hi</h1></header><p>Some words.</p><div class=ad>Buy</div><p>More.</p>"
        "</article><div class=sidebar><article><h1>Other</h1><p>Not this.</p></article></div>"
    )
    cases = {
        '<div class="content-sidebar-wrap"><article>': "Hi\n\nSome words.\n\nMore.",
        '<form id="page"><nav>Home</nav><article>': "Hi\n\nSome words.\n\nMore.",
        '<article class="post tag-social">': "Hi\n\nSome words.\n\nMore.",
        '<p>The real text.</p><div class="related"><article>': "The real text.",
        "<aside><article>": "",
        "<div hidden><article>": "",
    }
    assert extract(spark, weights, [prefix + body for prefix in cases]) == list(
        cases.values()
    )


def test_handles_edge_case_pages(spark, weights):
    long_text = prose(random.Random(7), 100_000)
    cases = {
        None: "",
        "": "",
        "<nav><a>Home</a></nav>": "",
        "no markup at all": "no markup at all",
        f"<p>a &#{'9' * 5_000}; &amp;lt; &nothing;</p>": "a \ufffd &lt; ¬hing;",
        "<p>cut off <a href='": "cut off",
        "<P>Upper</DIV></P><script>never closed": "Upper",
        "<form><div><p>A page that is one form.</p></div></form>": "",
        "<div>" * 20_000 + "deep" + "<a " * 20_000: "deep",
        f"<p>{long_text}</p>": long_text,
    }
    assert extract(spark, weights, list(cases) * 2) == list(cases.values()) * 2
    empty_df = table(spark, [], PAGE_SCHEMA)
    assert extract(spark, fit_weights(sample_weakly_labelled_pages(empty_df)), []) == []


def test_learns_layout_without_markup_hints_from_labelled_pages(spark):
    rng = random.Random(8)

    def generate_page():
        blocks = [prose(rng, rng.randint(3, 12)) for _ in range(rng.randint(2, 6))]
        links = "".join(f"<div><a>{prose(rng, 2)}</a></div>" for _ in range(3))
        items = "".join(f"<li>{block}</li>" for block in blocks)
        return f"<p>{prose(rng, 40)}</p>{links}<ul>{items}</ul>{links}", "\n\n".join(
            blocks
        )

    training_rows = [(n, *generate_page()) for n in range(40)] + [
        (40, None, None),
        (41, None, ""),
    ]
    pages, expected = map(list, zip(*(generate_page() for _ in range(30))))
    assert (
        extract(spark, fit_weights(table(spark, training_rows, PAGE_SCHEMA)), pages)
        == expected
    )
    assert extract(spark, fit_weights(table(spark, [], PAGE_SCHEMA)), pages) != expected
