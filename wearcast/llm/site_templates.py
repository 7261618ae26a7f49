"""Extract the main text of web pages by removing content that recurs across a host's pages.

The first pass hashes each page's subtrees by content and by layout alone, then counts how many of
the host's pages contain each hash. The second pass removes the recurring subtrees. The layout hash
detects template sections whose text varies, such as ads and comments.

The article container also recurs, so it is exempt. Within it, only exact content matches are
removed. Nested containers use the same threshold as outside the article, but a plain paragraph must
appear on nearly every page, because articles can quote each other. Markup heuristics remove the
boilerplate that the counts miss, for example on hosts with too few pages to infer a template.

Counting shuffles only hashes and partitions by hash, so a host can have any number of pages.
Template size is bounded by the average number of hashes per page divided by the minimum share. If
the combined templates are too large to broadcast, the pages are shuffled once for the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_digest

from wearcast.llm import articles, html_tree
from wearcast.llm.batches import map_rows
from wearcast.llm.html_tree import BLOCK_TAGS, PARAGRAPH_TAGS, Element
from wearcast.llm.text import utf8
from wearcast.operators.joins import lookup
from wearcast.session import materialize
from wearcast.validation import require_columns

# Sentinel hash added to every page, so its count is the host's page count.
_ANY_PAGE = b"page"


def extract_host(url: str | Column) -> Column:
    """Return a URL's lowercase host without user info or port, or null if it has no host."""
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
    return nullif(lower(regexp_extract(url, pattern, 1)), lit(""))


def _subtree_hashes(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the host, article hash, and subtree and path hashes of each page that has text."""
    for host, html in pages:
        page = html_tree.parse(html.decode(errors="replace"))
        hidden = articles.find_hidden(page)
        parts, _ = articles.locate_article(
            page, hidden | articles.find_boilerplate(page, hidden)
        )
        blocks = [
            node
            for node in page
            if node.chars and (node.tag in BLOCK_TAGS or node.label)
        ]
        hashes = {_ANY_PAGE, articles.article_path_hash(page[parts[0]])}
        hashes.update(block.place for block in blocks if "#" in block.label)
        hashes.update(
            digest for block in blocks for digest in (block.content, block.layout)
        )
        if page[0].chars:
            yield host, xxh3_64_digest(b"".join(page[i].content for i in parts)), list(
                hashes
            )


@dataclass(frozen=True)
class TemplateRemovalConfig:
    """Thresholds for detecting a host's template subtrees. Pages with the same article count once.

    A subtree must appear on at least ``min_pages`` and ``min_share`` of the pages. Plain paragraphs
    in the article use ``min_pages_inside`` and ``min_share_inside``. If ``markup_hints`` is false,
    markup is used only to locate the article, and only template and hidden content are removed.
    """

    min_pages: int = 3
    min_share: float = 0.1
    min_pages_inside: int = 4
    min_share_inside: float = 0.8
    markup_hints: bool = True

    def __post_init__(self):
        if min(self.min_pages, self.min_pages_inside) < 2:
            raise ValueError("A template needs at least two pages")
        if min(self.min_share, self.min_share_inside) <= 0:
            raise ValueError(
                "The shares must be positive, as they bound a template's size"
            )

    def templates(self, pages: DataFrame) -> DataFrame:
        """Return the ``recurring`` and ``constant`` template hashes for each ``host``."""
        host_pages = pages.select(
            extract_host("url").alias("host"), utf8("html")
        ).filter("host IS NOT NULL")
        hashed = map_rows(
            host_pages,
            _subtree_hashes,
            "host string, article binary, all array<binary>",
        )
        counts = materialize(
            hashed.select("host", "article", explode("all").alias("hash"))
            .groupBy("host", "hash")
            .agg(count_distinct("article").alias("n"))
            .filter(col("n") >= min(self.min_pages, self.min_pages_inside))
        )
        totals = counts.filter(col("hash") == lit(_ANY_PAGE)).selectExpr(
            "host", "n AS n_pages"
        )
        share = col("n") / col("n_pages")
        is_recurring = (col("n") >= self.min_pages) & (share >= self.min_share)
        is_constant = (col("n") >= self.min_pages_inside) & (
            share >= self.min_share_inside
        )
        return (
            lookup(counts, totals, ["host"])
            .filter(is_recurring | is_constant)
            .groupBy("host")
            .agg(
                collect_list(when(is_recurring, col("hash"))).alias("recurring"),
                collect_list(when(is_constant, col("hash"))).alias("constant"),
            )
        )

    def _main_text(self, html: str, recurring: set, constant: set) -> tuple[str, int]:
        page = html_tree.parse(html)
        removed = articles.find_hidden(page)
        boilerplate = articles.find_boilerplate(page, removed)
        parts, frames = articles.locate_article(page, removed | boilerplate, constant)
        ancestors = articles.find_ancestors(page, parts)

        template_nodes, hinted_nodes = set(), set()
        for part in parts:
            template_nodes |= _find_template_subtrees(page, part, recurring, constant)
            hinted_nodes |= (
                articles.find_widgets(page, part, recurring) if part else boilerplate
            )
        skipped = removed | set(parts)
        for index in articles.iter_retained_elements(page, skipped):
            element = page[index]
            if index in ancestors or not element.chars:
                continue
            if element.content in recurring or element.layout in recurring:
                template_nodes.add(index)
                skipped.add(index)
            elif index in boilerplate or articles.is_menu(element):
                hinted_nodes.add(index)

        suppressed: set[int] = set()
        if self.markup_hints:
            removed = removed | hinted_nodes
            suppressed = set(articles.iter_retained_elements(page, set(frames)))
        return "\n\n".join(
            html_tree.extract_text_blocks(page, removed | template_nodes, suppressed)
        ), len(template_nodes)

    def extract(self, pages: DataFrame) -> DataFrame:
        """Extract the main ``text`` and its length ``n_chars`` from each ``(page_id, url, html)``.

        ``n_template_subtrees`` counts the template subtrees removed. If ``has_template`` is false,
        only markup was used. Character references are decoded, whitespace within a block is
        collapsed, and blocks are separated by a blank line. Null or empty HTML gives empty text,
        and a page without a host has no template. Duplicate rows are preserved, ids do not affect
        extraction, other columns are ignored, and empty input gives an empty result.
        """
        require_columns(pages, ["page_id", "url", "html"], "the pages")
        host_pages = pages.select(
            "page_id", "url", "html", extract_host("url").alias("host")
        )
        joined = lookup(host_pages, self.templates(pages), ["host"], "left")

        def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for page_id, url, html, *template in rows:
                hash_sets = (set(hashes or ()) for hashes in template)
                text, n_removed = self._main_text(
                    html.decode(errors="replace"), *hash_sets
                )
                yield page_id, url, text, len(text), n_removed, any(template)

        return map_rows(
            joined.select("page_id", "url", utf8("html"), "recurring", "constant"),
            extract_partition,
            "page_id bigint, url string, text string, n_chars bigint, n_template_subtrees int,"
            " has_template boolean",
        )


def _find_template_subtrees(
    page: list[Element], part: int, recurring: set, constant: set
) -> set[int]:
    """Return the indices of the template subtrees within one part of the article.

    Plain paragraphs, or containers shared by only some pages, are excluded if they make up most of
    the article, because those pages are then versions of the same text.
    """
    matches: set[int] = set()
    for index in (
        articles.iter_retained_elements(page, matches, part)
        if recurring or constant
        else ()
    ):
        element = page[index]
        is_container = (
            element.tag in ("div", "section") or element.tag == "p" and element.label
        )
        if element.content in constant and element.tag in BLOCK_TAGS:
            matches.add(index)
        elif is_container and element.content in recurring and index != part:
            matches.add(index)
    paragraphs = {
        i for i in matches if page[i].tag in PARAGRAPH_TAGS and not page[i].label
    }
    containers = {i for i in matches if page[i].content not in constant}
    if (
        part
        and len(paragraphs) > 1
        and 3 * sum(page[i].chars for i in paragraphs) > 2 * page[part].chars
    ):
        matches -= paragraphs
    return (
        matches - containers
        if 2 * sum(page[i].chars for i in containers) > page[part].chars
        else matches
    )
