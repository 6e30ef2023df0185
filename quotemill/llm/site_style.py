"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged by path. Elements whose presentation and content repeat
across pages have low entropy on both and belong to the site template; elements that vary hold the
main content. The merge is an aggregation, so no task holds a whole site in memory, and each page
is joined only to the list of its own template elements.
"""

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    ln,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    try_divide,
    unhex,
    when,
)

from quotemill.llm.blocks import map_blocks, sanitize_text
from quotemill.llm.dom import Element, Page
from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import checkpoint_to_parquet

# Markup-based weights scale an element's importance, which matters most on small sites.
_WEIGHT_OF_FURNITURE = 0.25
_WEIGHT_IN_ARTICLE = 2.0
_FEATURES = {
    "host": "STRING",
    "page": "BIGINT",
    "digest": "BINARY",
    "element": "BINARY",
    "feature": "BIGINT",
    "n_chars": "BIGINT",
    "weight": "DOUBLE",
}


def build_style_tree(pages: DataFrame) -> DataFrame:
    """Return one row per ``element`` found on at least two distinct pages of a ``host``.

    ``presentation`` is the base-``n_pages`` entropy of the element's child tag sequence across
    pages. ``content`` is 1 minus the mean entropy, in the same base, of its text blocks'
    distribution over pages. ``importance`` is low only if both are. All three range from 0 to 1.
    Pages with the same text outside menus, adverts and other boilerplate count as one.
    """
    return _aggregate_features(_features(pages))


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the ``page_id``, ``url`` and extracted main ``text`` of every input row.

    Text blocks are emitted in page order, one per line, with character references decoded and
    whitespace collapsed. An element is kept if its importance from :func:`build_style_tree` reaches
    ``threshold`` after markup weighting: higher inside the article, and lower outside it, for links
    and for boilerplate such as menus, adverts and comments. Elements holding most of a marked
    article are always kept, and hidden elements are always dropped. An element found on no other
    page of the site has an importance of 1.

    Null ``html`` yields empty text. A page with no host, or the only page of its host, is scored on
    markup alone. Ids may be null. Duplicate rows are each extracted but counted only once.
    """
    features = checkpoint_to_parquet(_features(pages))
    tree = checkpoint_to_parquet(
        _aggregate_features(features).select("host", "element", "importance")
    )
    # Importance is at most 1, so elements weighted below the threshold can skip the join.
    candidates = features.filter(col("weight") >= threshold)
    candidates = candidates.select("host", "digest", "element", "weight").distinct()
    templates = checkpoint_to_parquet(
        salted_join(candidates, tree, ["host", "element"])
        .filter(col("importance") * col("weight") < threshold)
        .groupBy("host", "digest")
        .agg(collect_list("element").alias("template"))
    )
    keyed_pages = _select_keyed_pages(pages, col("page_id").cast("bigint"), "url")

    def extract_texts(block: pa.RecordBatch) -> dict:
        texts = [
            _extract_page_text(
                Page(html.as_py()), set(template.as_py() or ()), threshold
            )
            for html, template in zip(block["text"], block["template"])
        ]
        return {"page_id": block["page_id"], "url": block["url"], "text": texts}

    with_templates = salted_join(keyed_pages, templates, ["host", "digest"], "left")
    return map_blocks(
        with_templates, extract_texts, "page_id BIGINT, url STRING, text STRING"
    )


def _features(pages: DataFrame) -> DataFrame:
    return map_blocks(
        _select_keyed_pages(pages).filter(col("host").isNotNull()),
        _extract_page_features,
        ", ".join(f"{name} {data_type}" for name, data_type in _FEATURES.items()),
    )


def _aggregate_features(features: DataFrame) -> DataFrame:
    feature_counts = (
        features.drop("digest", "weight")
        .distinct()
        .groupBy("host", "element", "feature", "n_chars")
        .agg(count("*").alias("n"))
    )
    n = col("n")
    n_chars = col("n_chars")
    is_style = col("n_chars") == 0
    element_stats = feature_counts.groupBy("host", "element").agg(
        F.sum(when(is_style, n)).alias("n_pages"),
        F.sum(when(is_style, n * ln(n))).alias("style_spread"),
        try_divide(F.sum(n_chars * n * ln(n)), F.sum(n_chars * n)).alias("text_spread"),
    )
    presentation = 1 - try_divide("style_spread", col("n_pages") * ln("n_pages"))
    content = coalesce(1 - try_divide("text_spread", ln("n_pages")), lit(0.0))
    # Round so that floating-point summation order cannot flip a tie with the threshold.
    return element_stats.filter(col("n_pages") > 1).select(
        "host",
        "element",
        "n_pages",
        F.round(presentation, 6).alias("presentation"),
        F.round(content, 6).alias("content"),
        F.round(1 - (1 - presentation) * (1 - content), 6).alias("importance"),
    )


def _select_keyed_pages(pages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Key pages by host and HTML digest, since ids may be null or duplicated."""
    df = pages.select(*extra_cols, _extract_host(), sanitize_text("html"))
    return df.withColumn("digest", unhex(sha2("text", 256)))


def _extract_host() -> Column:
    host_port = regexp_extract(
        "url", r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#\s]*)", 1
    )
    return nullif(lower(regexp_replace(host_port, r":\d*$", "")), lit("")).alias("host")


def _extract_page_features(block: pa.RecordBatch) -> dict:
    """Emit one feature row per element style (with ``n_chars`` 0) and one per text block.

    A style row carries its element's ``weight`` only if importance decides whether text is kept.
    """
    rows = []
    for host, digest, html in zip(
        *(block[n].to_pylist() for n in ("host", "digest", "text"))
    ):
        page = Page(html)
        weights, article_bodies = _compute_markup_weights(page)
        candidates = {
            element for element, _ in page.blocks if not element.is_hidden
        } - article_bodies
        final_weights = {
            element: _apply_link_density_penalty(element, weights[element])
            for element in candidates
        }
        texts = [
            (element, _hash(text), len(text), None) for element, text in page.blocks
        ]
        styles = [
            (e, _hash(" ".join(e.children)), 0, final_weights.get(e))
            for e in page.elements
        ]
        page_hash = _hash(
            str(
                [text_hash for element, text_hash, *_ in texts if weights[element] >= 1]
            )
        )
        rows += [
            (host, page_hash, digest, element.key, *rest)
            for element, *rest in styles + texts
        ]
    columns = dict(zip(_FEATURES, map(list, zip(*rows))))
    return columns | {"weight": pa.array(columns["weight"], pa.float64())}


def _hash(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "little", signed=True
    )


def _apply_link_density_penalty(element: Element, weight: float) -> float:
    is_reference = element.n_links < 2 and weight == _WEIGHT_IN_ARTICLE
    link_density = 0 if is_reference else element.n_link_chars / max(element.n_chars, 1)
    return weight * (1 - link_density)


def _extract_page_text(page: Page, template_keys: set[bytes], threshold: float) -> str:
    weights, article_bodies = _compute_markup_weights(page)

    def is_main_content(element: Element) -> bool:
        meets_threshold = (
            _apply_link_density_penalty(element, weights[element]) >= threshold
        )
        return (
            meets_threshold and element.key not in template_keys
        ) or element in article_bodies

    content_elements = {
        element
        for element in page.elements
        if not element.is_hidden and is_main_content(element)
    }
    return "\n".join(
        text for element, text in page.blocks if element in content_elements
    )


def _compute_markup_weights(page: Page) -> tuple[dict[Element, float], set[Element]]:
    """Return each element's markup weight and the elements holding most of the article text."""
    # Per subtree: non-link text length, that length without boilerplate, and title presence.
    text_len = {
        e: 0 if e.is_hidden else max(e.n_chars - e.n_link_chars, 0)
        for e in page.elements
    }
    content_len = dict(text_len)
    has_title = {element: element.has_title for element in page.elements}
    for element in page.elements[:0:-1]:
        text_len[element.parent] += text_len[element]
        content_len[element.parent] += (
            0 if element.is_furniture else content_len[element]
        )
        has_title[element.parent] |= has_title[element]

    root = page.elements[0]
    in_boilerplate = {root: False}
    for element in page.elements[1:]:
        # A form or "has-sidebar" wrapper around the title and most of the text is not boilerplate.
        is_wrapper = has_title[element] and 2 * text_len[element] > text_len[root]
        is_wrapper &= element.tag in ("div", "form", "section")
        is_boilerplate = element.is_furniture and not is_wrapper
        is_boilerplate &= not (element.is_main and has_title[element])
        in_boilerplate[element] = (
            in_boilerplate[element.parent] or is_boilerplate or element.is_hidden
        )

    candidates = [
        element
        for element in page.elements
        if element.is_main and not in_boilerplate[element]
    ]
    max_len = max((content_len[element] for element in candidates), default=0)
    article = max(
        (
            element
            for element in candidates
            if has_title[element] or 5 * content_len[element] >= content_len[root]
        ),
        key=lambda e: (
            has_title[e],
            e.tag == "article" and (has_title[e] or 2 * content_len[e] >= max_len),
            content_len[e],
        ),
        default=None,
    )

    weights = {root: _WEIGHT_OF_FURNITURE if article else 1.0}
    for element in page.elements[1:]:
        inherited = (
            _WEIGHT_IN_ARTICLE if element is article else weights[element.parent]
        )
        weights[element] = (
            _WEIGHT_OF_FURNITURE if in_boilerplate[element] else inherited
        )
    article_elements = [
        element for element in page.elements if weights[element] == _WEIGHT_IN_ARTICLE
    ]
    return weights, {
        element
        for element in article_elements
        if 2 * content_len[element] > content_len[article]
    }
