"""Extract the main text of web pages by removing each site's template.

Every block's subtree is hashed, the hashes are counted per host, and subtrees that recur on many of a host's
pages are removed. Frequency counts miss boilerplate that differs on every page, such as reader comments, and don't
work for hosts with only a page or two. The remaining content is therefore classified by the page's own markup.
"""

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.generators import inline_struct
from rxledger.llm.html_tree import BLOCK_TAGS, PROSE_TAGS, Element, Page
from rxledger.llm.rows import (
    sanitize_text,
    temp_column_name,
    with_computed_columns,
    join_results,
)
from rxledger.operators.keys import broadcast_if_small
from rxledger.runtime import materialize

# Thresholds for a wrapper's fraction of all page text, and an article's fraction of the non-boilerplate text.
WRAPPER_TEXT_FRACTION = 0.8
ARTICLE_TEXT_FRACTION = 1 / 3


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's distinct pages that must contain a subtree."""

    pages: int
    share: float

    def holds(self, page_count: Column, host_page_count: Column) -> Column:
        """Return whether the page counts meet both thresholds."""
        return (page_count >= self.pages) & (page_count / host_page_count >= self.share)


@dataclass(frozen=True)
class TemplateSettings:
    """Template detection thresholds: ``layout`` applies to blocks around an article, ``prose`` to blocks within it.

    ``prose`` is stricter because a site's articles can legitimately repeat sentences. Outside a marked-up article,
    a block on at least ``common_pages`` pages also counts as template, regardless of the host's total page count.
    """

    layout: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.1)
    prose: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.6)
    common_pages: int = 1_000


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    host = F.regexp_extract(
        sanitize_text(url_col),
        r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def _page_key(url_col: str, html_col: str) -> Column:
    return F.struct(
        extract_host(url_col).alias("host"), F.xxhash64(html_col).alias("digest")
    )


def _classify_by_markup(page: Page) -> tuple[list[Element] | None, list[Element]]:
    """Return the content elements (None if the markup identifies none) and the boilerplate elements."""
    boilerplate = [element for element in page.elements if element.is_furniture]
    content = [element for element in page.elements if element.is_content]
    in_boilerplate, in_content = page.covered_by(boilerplate), page.covered_by(content)
    headlines = (element for element in page.elements if element.tag == "h1")
    headline = min(
        headlines,
        key=lambda h1: (not in_content[h1.start], in_boilerplate[h1.start]),
        default=None,
    )
    if headline:
        # An element enclosing an article's headline, or a headline and most of the page, is a wrapper, not boilerplate.
        page_chars = max(element.parent.chars for element in page.elements)
        wrappers = {
            el
            for el in boilerplate
            if in_content[headline.start]
            or el.chars > WRAPPER_TEXT_FRACTION * page_chars
        }
        boilerplate = [
            el for el in boilerplate if not (el in wrappers and el.holds(headline))
        ]
        if in_content[headline.start]:
            return [[el for el in content if el.holds(headline)][-1]], boilerplate
    in_boilerplate = page.covered_by(boilerplate)
    if content := [element for element in content if not in_boilerplate[element.start]]:
        articles = [element for element in content if element.tag == "article"]
        if sum(el.chars for el in articles) > ARTICLE_TEXT_FRACTION * max(
            el.chars for el in content
        ):
            content = articles
        return content + ([headline] if headline else []), boilerplate
    return None, boilerplate + list(filter(_is_menu, page.elements))


def _is_menu(element: Element) -> bool:
    """Return whether the element is a block of links with at most a separator between them."""
    return (
        element.tag in BLOCK_TAGS
        and element.links > 1
        and element.chars - element.link_chars < element.links
    )


def _find_article(
    page: Page, content: list[Element] | None, excluded: list[Element]
) -> list[Element] | None:
    """Return the marked-up article, or else the innermost container with the headline and enough remaining text.

    A container is skipped if a sibling has the same tag and classes, since it is then only part of the article.
    """
    if any(element.tag == "article" for element in content or ()):
        return content
    offsets = [
        0,
        *accumulate(
            len((fragment or "").strip()) for fragment in page.select(content, excluded)
        ),
    ]
    sizes = {
        element: size
        for element in page.elements
        if (size := offsets[element.end] - offsets[element.start])
    }
    sibling_counts = Counter(
        (element.parent, element.tag, element.classes) for element in sizes
    )
    container = headline = next(
        (element for element in sizes if element.tag == "h1"), None
    )
    while container in sizes and container not in (content or ()):
        is_unique = (
            sibling_counts[container.parent, container.tag, container.classes] == 1
        )
        if is_unique and sizes[container] - sizes[headline] >= ARTICLE_TEXT_FRACTION * (
            offsets[-1] - sizes[headline]
        ):
            return [container]
        container = container.parent
    return content


def _fingerprint_page(html: str) -> dict:
    page = Page(html)
    subtrees = {
        element.digest
        for element in page.elements
        if element.tag in BLOCK_TAGS and element.chars
    }
    return {
        "story": xxhash.xxh3_128_digest(page.text(*_classify_by_markup(page)).encode()),
        "subtrees": sorted(subtrees),
    }


def _find_layout_blocks(
    page: Page,
    recurring: list[Element],
    article: list[Element],
    excluded: list[Element],
) -> list[Element]:
    """Return the ``recurring`` blocks that are neither inside ``article`` nor prose in an unmarked article.

    An unmarked article is a container with page-specific prose, or one that is longer than all page-specific text
    and whose children recur while the container as a whole does not.
    """
    if not recurring:
        return []
    offsets = [
        0,
        *accumulate(
            len("".join((fragment or "").split()))
            for fragment in page.select(None, recurring + excluded)
        ),
    ]
    with_unique_text = {
        el for el in page.elements if offsets[el.end] > offsets[el.start]
    }
    composites = {el.parent for el in recurring}.difference(recurring, with_unique_text)
    containers = {el.parent for el in with_unique_text if el.tag in PROSE_TAGS}
    containers |= {el for el in composites if el.chars > offsets[-1]}
    unmarked_articles = {el for el in containers if el.tag not in ("", "html", "body")}
    in_article = page.covered_by(article)
    return [
        el
        for el in recurring
        if not (
            in_article[el.start]
            or el.tag in PROSE_TAGS
            and el.parent in unmarked_articles
        )
    ]


def _extract_page_text(
    html: str, layout: Collection[int], prose: Collection[int], common: Collection[int]
) -> str:
    page = Page(html)
    content, boilerplate = _classify_by_markup(page)
    blocks = [element for element in page.elements if element.tag in BLOCK_TAGS]
    always_excluded = boilerplate + [block for block in blocks if block.digest in prose]
    article = _find_article(page, content, always_excluded)
    if content and all(element.is_article for element in content):
        return page.text(article, always_excluded)
    in_article = page.covered_by(
        element for element in page.elements if element.is_article
    )
    outer_blocks = [block for block in blocks if not in_article[block.start]]
    excluded = always_excluded + [
        block for block in outer_blocks if block.digest in common
    ]
    # Within a main region, treat the headline's container as the article.
    inferred_article = article if content and article is not content else []
    excluded += _find_layout_blocks(
        page,
        [block for block in outer_blocks if block.digest in layout],
        inferred_article,
        excluded,
    )
    # If no text remains, the recurring container was the article itself, published at several URLs.
    return page.text(_find_article(page, content, excluded), excluded) or page.text(
        article, always_excluded
    )


def find_templates(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    settings: TemplateSettings = TemplateSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return the hashes of recurring subtrees as two DataFrames, keyed by ``host`` and by ``page``.

    Subtrees that meet a ``share`` threshold are listed per host as ``layout``, ``prose`` and ``common``, so these
    arrays are bounded by the size of the host's largest page divided by ``share``. Other ``common`` subtrees have no
    such bound and are listed with the pages that contain them. Pages with the same article are counted once.
    """

    @F.arrow_udf("struct<story: binary, subtrees: array<bigint>>")
    def fingerprint_pages(htmls: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"story": pa.binary(), "subtrees": pa.list_(pa.int64())}
        )
        return pa.array(
            (_fingerprint_page(html.as_py()) for html in htmls),
            result_type,
            size=len(htmls),
        )

    keyed_pages = pages.select(
        extract_host(url_col),
        _page_key(url_col, html_col)["digest"],
        sanitize_text(html_col),
    )
    keyed_pages = keyed_pages.toDF("host", "digest", "html").dropna(subset="host")
    fingerprints = materialize(
        keyed_pages.select("host", "digest", inline_struct(fingerprint_pages("html")))
    )
    distinct_articles = fingerprints.groupBy("host", "story").agg(
        F.min("subtrees").alias("subtrees")
    )
    # Append a null sentinel to every page's subtrees so the same aggregation also counts the host's pages.
    subtree = F.explode(F.array_append("subtrees", F.lit(None).cast("long"))).alias(
        "subtree"
    )
    counts = (
        distinct_articles.select("host", subtree)
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
    )
    min_pages = min(settings.layout.pages, settings.prose.pages, settings.common_pages)
    counts = materialize(counts.filter(F.col("pages") >= min_pages))
    host_counts = counts.filter(F.col("subtree").isNull()).select(
        "host", F.col("pages").alias("host_pages")
    )
    thresholds = {"layout": settings.layout, "prose": settings.prose}
    flags = {
        name: threshold.holds(F.col("pages"), F.col("host_pages"))
        for name, threshold in thresholds.items()
    }
    flags["common"] = F.col("pages") >= settings.common_pages
    classified = (
        counts.dropna().join(broadcast_if_small(host_counts), "host").withColumns(flags)
    )
    # Materialize first so only a host's template subtrees are shuffled to one task, not all its repeated subtrees.
    recurring = materialize(classified.filter("layout OR prose OR common"))
    meets_share_threshold = F.col("layout") | F.col("prose")
    hash_lists = (
        F.collect_list(F.when(F.col(name), F.col("subtree"))).alias(name)
        for name in flags
    )
    per_host = recurring.filter(meets_share_threshold).groupBy("host").agg(*hash_lists)

    page_subtrees = fingerprints.select(
        "host",
        F.struct("host", "digest").alias("page"),
        F.explode("subtrees").alias("subtree"),
    )
    common_only = broadcast_if_small(
        recurring.filter(~meets_share_threshold).select("host", "subtree")
    )
    per_page = (
        page_subtrees.join(common_only, ["host", "subtree"])
        .groupBy("page")
        .agg(F.collect_set("subtree").alias("common"))
    )
    return per_host, per_page


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Add ``text`` (the page's article text) and ``n_chars`` (its length in code points).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and template-only pages yield an empty string. Malformed HTML is parsed on a best-effort basis, at
    any nesting depth. Pages without a host have no template, and duplicate pages don't count toward one.
    """

    @F.arrow_udf("string")
    def extract_texts(
        htmls: pa.Array,
        layout_hashes: pa.Array,
        prose_hashes: pa.Array,
        common_hashes: pa.Array,
    ) -> pa.Array:
        rows = zip(htmls, layout_hashes, prose_hashes, common_hashes)
        texts = [
            _extract_page_text(
                html.as_py(), *(set(hashes.as_py() or ()) for hashes in hash_lists)
            )
            for html, *hash_lists in rows
        ]
        return pa.array(texts, pa.string())

    per_host, per_page = map(
        materialize, find_templates(pages, url_col, html_col, settings)
    )
    site_col = temp_column_name(pages, "_site")
    page_col = temp_column_name(pages, "_page")
    joined = join_results(
        pages, extract_host(url_col), per_host, lambda template: {site_col: template}
    )
    joined = join_results(
        joined,
        _page_key(url_col, html_col),
        per_page,
        lambda template: {page_col: template},
    )
    common = F.concat(
        *(F.coalesce(F.col(name)["common"], F.array()) for name in (site_col, page_col))
    )
    text = extract_texts(
        sanitize_text(html_col),
        F.col(site_col)["layout"],
        F.col(site_col)["prose"],
        common,
    )
    return with_computed_columns(
        joined, text, lambda col: {"text": col, "n_chars": F.length(col).cast("long")}
    ).drop(site_col, page_col)
