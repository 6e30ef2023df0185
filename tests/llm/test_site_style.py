"""Tests for site template detection and article extraction. All pages are synthetic."""

import html
import math
import re

import pytest

from quotemill.llm import plans
from quotemill.llm.dom import Page
from quotemill.llm.site_style import extract_main_text, build_style_tree
from quotemill.llm.tables import read_text_table
from tests.llm.support import generate_prose, make_text_table
from tests.support import settings, collect_sorted

SINGLE_PAGES = {
    None: "",
    "": "",
    "plain < text": "plain < text",
    "<p>a\n  b&nbsp;&amp;amp; &#x41;&copy;": "a b &amp; A©",
    "<p>a<p>in<b>line</b><br>on<hr>c": "a\ninline on\nc",
    '<title>t</title><script>x="</p>"</script><!-- <p>no --><p title="a>b">yes<style>p{': "yes",
    "<p>a <span hidden>no</span>b<svg><text>no</text></svg> c<p style='display: none'>no": "a b c",
    "<header>no</header><main><article><header><h1>T</h1></header><p>a <a href=x>b</a></p>"
    "<div class='ad-slot'>no</div><ul><li>c<li>d</ul><table><tr><td>e<td>f</table>"
    "<form>no</form><section id=comments><article><p>no no no no no no no no no</article></section>"
    "<footer>no</footer></article><div>no</div></main><aside>no</aside>": "T\na b\nc\nd\ne\nf",
    "<form><div class='has-sidebar'><h1>T</h1><p>the text<div class=sidebar>no</div></div></form>"
    "<div><a href=1>no</a> <a href=2>no</a></div>": "T\nthe text",
    "<article><p>a <span class=ad>no <span>no</span> no</span> b <a class=promo href=x>no</a> c"
    "<ins class=adsbygoogle>no</ins></article>": "a b c",
    "<article><p>a <span class=ad>never closed<p>b</article>": "a\nb",
    "<article><h2><span id=Ads_in_print>T</span></h2><pre>x <span class=comment># y": "T\nx # y",
    "<site-header>no</site-header><p>a <stock-quote>b</stock-quote> c</p><amp-ad>no</amp-ad>"
    "<x-box class=cookie-notice><p>no</x-box><label>no</label><p>d": "a b c\nd",
    "<p>a<script src='x'/>no</script><p>b<script src='y'/><p>c<script>no</script>": "a\nb\nc",
    "<div>" * 5_000 + "deep" + "</b>" * 5_000: "deep",
    "<p>x</p>" * 30_000 + f"&#{'9' * 5_000};<a href='": "x\n" * 30_000 + "�",
}


def make_unmarked_page(page_id):
    """Return HTML and article text for a page whose template is only detectable by repetition."""
    paragraphs = [generate_prose(20, 10 * page_id + n) for n in range(1 + page_id % 3)]
    paragraphs += ["A line that most articles have."] * (page_id % 10 > 0)
    source = (
        f"<div>Welcome to our site</div><div><div>Buy offer {page_id % 3} today</div>"
        f"<div><p>{'<p>'.join(paragraphs)}</div></div><div><p>All rights reserved</div>"
    )
    return source, "\n".join(paragraphs)


def collect_main_text(spark, rows):
    return collect_sorted(
        extract_main_text(make_text_table(spark, "pages", rows)), "page_id", "text"
    )


def test_removes_template_from_skewed_site_without_markup_hints(spark):
    pages = [make_unmarked_page(page_id) for page_id in range(900)]
    rows = [
        (n, f"https://Hot.example:80/{n}", source)
        for n, (source, _) in enumerate(pages)
    ]
    rows.append((900, "https://other.example/", "<div>Welcome to our site</div>"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_main_text(spark, rows)
    assert actual == [
        *enumerate(text for _, text in pages),
        (900, "Welcome to our site"),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_removes_template_from_small_section_of_large_site(spark, broadcast_limit):
    layouts = ["<section>Archive notice</section><section>%s</section>"] * 3
    layouts += ["<div>Welcome to our site</div><div>%s</div>"] * 4_000
    texts = [generate_prose(10, page_id) for page_id in range(len(layouts))]
    rows = [
        (n, "http://a.example", layout % texts[n]) for n, layout in enumerate(layouts)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_main_text(spark, rows + [(None, *rows[0][1:])] * 2)
    assert actual == [*[(None, texts[0])] * 2, *enumerate(texts)]


def test_entropies_match_manual_calculation(spark):
    sources = ["<p>aa", "<p>aa<p>bb", "<p>cc", "<p>dd<p>ee"]
    rows = [(n, "http://a.example", source) for n, source in enumerate(sources * 2)]
    (root,) = build_style_tree(make_text_table(spark, "pages", rows)).collect()
    content_importance = 1 - (2 / 6) * math.log(2, 4)
    assert root[2:] == pytest.approx(
        (4, 0.5, content_importance, 1 - 0.5 * (1 - content_importance)), abs=1e-6
    )


def test_pages_without_url_fall_back_to_markup_heuristics(spark):
    rows = [(page_id, None, source) for page_id, source in enumerate(SINGLE_PAGES)]
    assert collect_main_text(spark, rows) == list(enumerate(SINGLE_PAGES.values()))


def test_duplicate_pages_are_not_treated_as_template(spark):
    rows = [(None, "http://a.example", "<div>Same</div>")] * 2
    rows += [
        (n, "http://b.example", f"<div>{n}</div><article>Same</article>")
        for n in (1, 2)
    ]
    assert collect_main_text(spark, rows) == [
        (None, "Same"),
        (None, "Same"),
        (1, "Same"),
        (2, "Same"),
    ]
    assert collect_main_text(spark, []) == []


def test_element_keys_ignore_digits_in_ids():
    page_a, page_b = (
        Page(f"<div id=post-{post_id}><div>x</div></div>") for post_id in (1, 22)
    )
    assert [element.key for element in page_a.elements] == [
        element.key for element in page_b.elements
    ]


def test_job_extracts_sample_articles_exactly(spark, sample_dir):
    def extract_article(source):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_sorted(read_text_table(spark, sample_dir, "pages"))
    expected = [
        (*page[:2], text := extract_article(page[2]), len(text)) for page in pages
    ]
    assert collect_sorted(plans.page_texts(spark, sample_dir)) == expected
