"""Article detection and boilerplate classification for a single HTML page."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

from wearcast.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, PARAGRAPH_TAGS, Element

# Tags that never render body text, and tags that HTML defines as peripheral content.
CONTROL_TAGS = frozenset(
    "button select datalist label svg canvas object audio video template".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())

MAX_PROSE_IN_MENU = 0.25

# Class, id and role keywords for user comments, for widgets that can also appear inside an
# article, and for other boilerplate. The last group is ambiguous: it may name a section's topic.
_COMMENT_WORDS = "comments?|commentlist|reply|replies"
_WIDGET_WORDS = rf"""{_COMMENT_WORDS}|ads?|adv|advert\w*|adsbygoogle|sponsor\w*|promo\w*|banner
    |(?:top|main|side|site|sub)?(?:nav|navbar|navigation|menubar)|topbar|toolbar|breadcrumbs?|pager
    |pagination|masthead|footer|contentinfo|sidebar|complementary|widgets?|share|sharing|social
    |cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|signup"""
_TOPIC_WORDS = """(?:top|main|side|site|sub)?menu|head(?:er)?|copyright|legal|disclaimer|related
    |recommended|alert|dialog|login|search|discussion"""

_COMMENTS, _SLOT, _FURNITURE = (
    re.compile(rf"(?<![a-z])(?:{words})(?![a-z])", re.VERBOSE)
    for words in (_COMMENT_WORDS, _WIDGET_WORDS, f"{_WIDGET_WORDS}|{_TOPIC_WORDS}")
)
# Modifier classes that describe an element's features or topic, or mark the article's own header.
_ARTICLE_WORDS = "post|entry|article|story"
_QUALIFIERS = re.compile(
    rf"(?<![a-z])(?:(?:has|with(out)?|no|tag|category|topic)[-_]|(?:{_ARTICLE_WORDS})[-_]*head)\S*"
)


class ArticleLocation(NamedTuple):
    """The article's subtrees (``parts``) and the subtrees sure to contain all of it (``frames``)."""

    parts: list[int]
    frames: list[int]


def is_article(element: Element) -> bool:
    """Return whether the element is marked up as an article."""
    return element.tag == "article" or "=article" in element.label


def is_main(element: Element) -> bool:
    """Return whether the element is marked up as the page's main content."""
    return element.tag == "main" or "role=main" in element.label


def is_menu(element: Element) -> bool:
    """Return whether the element is a block that consists mostly of links."""
    return (
        element.tag in BLOCK_TAGS and element.prose < MAX_PROSE_IN_MENU * element.chars
    )


def iter_retained_elements(
    page: list[Element], removed: Collection[int], root: int = 0
) -> Iterator[int]:
    """Yield indices from ``root`` down, skipping ``removed`` subtrees, which may grow mid-iteration."""
    idx = root
    while idx < page[root].end:
        if idx not in removed:
            yield idx
        idx = page[idx].end if idx in removed else idx + 1


def find_ancestors(page: list[Element], indices: Iterable[int]) -> set[int]:
    """Return the indices of all ancestors of the given elements."""
    ancestors: set[int] = set()
    for idx in indices:
        while idx and (idx := page[idx].parent) not in ancestors:
            ancestors.add(idx)
    return ancestors


def find_hidden(page: list[Element]) -> set[int]:
    """Return the roots of hidden, control and media subtrees."""
    return {
        i
        for i, el in enumerate(page)
        if el.tag in CONTROL_TAGS or "[hidden]" in el.label
    }


def _semantic_label(page: list[Element], element: Element) -> str:
    """Return the label without modifier classes. Inline text is never boilerplate, so it has none."""
    if not element.label:
        return ""
    is_inline = element.tag not in BLOCK_TAGS and page[element.parent].tag in (
        *PARAGRAPH_TAGS,
        "code",
    )
    return "" if is_inline else _QUALIFIERS.sub("", element.label)


def find_boilerplate(page: list[Element], hidden: Collection[int]) -> set[int]:
    """Return the subtrees marked up as menus, notices, ads, forms and other boilerplate.

    Article detection skips these subtrees, so article wrappers are excluded regardless of label.
    A wrapper is an ancestor of the main element or of an article with an ``h1``, or an element
    whose removal would leave the page with almost no prose.
    """
    labels = [_semantic_label(page, element) for element in page]
    boilerplate = {
        idx
        for idx, (element, label) in enumerate(zip(page, labels))
        if element.tag in BOILERPLATE_TAGS
        or element.tag == "form"
        or (element.tag == "header" and not re.search(_ARTICLE_WORDS, element.label))
        or (label and element.tag not in HEADING_TAGS and _FURNITURE.search(label))
    }
    h1_ancestors = find_ancestors(
        page, (i for i, el in enumerate(page) if el.tag == "h1")
    )
    content_roots = [
        i
        for i, el in enumerate(page)
        if is_main(el) or i in h1_ancestors and is_article(el)
    ]
    boilerplate -= find_ancestors(page, content_roots).union(content_roots)
    boilerplate -= {idx for idx in h1_ancestors if 2 * page[idx].prose > page[0].prose}
    content_end = 0
    for idx in sorted(h1_ancestors):
        if idx < content_end and page[idx].tag not in BOILERPLATE_TAGS:
            boilerplate.discard(idx)
        elif is_main(page[idx]) or is_article(page[idx]):
            content_end = page[idx].end

    # Attribute prose to its nearest boilerplate or hidden ancestor, or else to the page root.
    owners = [0]
    prose_by_owner = {0: page[0].prose}
    content_owners = set()
    for idx, element in enumerate(page[1:], 1):
        owners.append(
            idx if idx in boilerplate or idx in hidden else owners[element.parent]
        )
        if owners[-1] == idx:
            prose_by_owner[idx] = element.prose
            prose_by_owner[owners[element.parent]] -= element.prose
        if is_article(element) or is_main(element):
            content_owners.add(owners[-1])
    definite = {
        i
        for i in boilerplate
        if page[i].tag in BOILERPLATE_TAGS or _COMMENTS.search(labels[i])
    }
    ambiguous = [
        idx
        for idx in iter_retained_elements(page, definite.union(hidden))
        if idx in boilerplate
    ]
    scores = {
        idx: prose_by_owner[idx] * (1 if idx in content_owners else 1 / 3)
        for idx in ambiguous
    }
    if (
        0 not in content_owners
        and scores
        and scores[best := max(scores, key=scores.get)] > prose_by_owner[0]
    ):
        boilerplate -= {best, *find_ancestors(page, [best])}
    return boilerplate


def find_widgets(
    page: list[Element], root: int, recurring_hashes: Collection[bytes]
) -> set[int]:
    """Return the ads, forms, comments and other widgets within one article subtree.

    A tag or class is enough to identify a widget. An id often just repeats a section's title, and
    other keywords may be its topic, so these count only when confirmed by the host's
    ``recurring_hashes`` or by link density. An element holding most of the article is not a widget.
    """
    widgets: set[int] = set()
    heading_ancestors = find_ancestors(
        page, (i for i in range(root, page[root].end) if page[i].tag in HEADING_TAGS)
    )
    for idx in iter_retained_elements(page, widgets, root):
        element = page[idx]
        label = "" if element.tag in HEADING_TAGS else _semantic_label(page, element)
        if element.tag in BOILERPLATE_TAGS or _COMMENTS.search(
            class_label := label.partition("#")[0]
        ):
            is_widget = element.prose < page[root].prose
        elif 3 * element.prose > 2 * page[root].prose and not _COMMENTS.search(label):
            is_widget = False
        elif element.tag == "form" or _SLOT.search(class_label):
            is_widget = True
        elif _SLOT.search(label):
            is_section = idx in heading_ancestors or element.tag == "section"
            is_widget = (
                element.place in recurring_hashes or is_menu(element) or not is_section
            )
        else:
            is_widget = _FURNITURE.search(label) and (
                element.content in recurring_hashes or is_menu(element)
            )
        if is_widget and idx != root:
            widgets.add(idx)
    return widgets


def _find_densest_block(
    page: list[Element], retained: list[int], ignored_hashes: Collection[bytes]
) -> int:
    """Return the block with the highest prose score, which halves at each intervening container."""
    scores = {idx: page[idx].prose for idx in retained}
    for idx in range(1, len(page)):
        if page[idx].parent in scores:
            scores[page[idx].parent] -= page[idx].prose
    h1_parents = {page[idx].parent for idx in retained if page[idx].tag == "h1"}
    block_parents = {
        page[idx].parent for idx in retained if page[idx].tag in BLOCK_TAGS
    }
    best, best_score = 0, 0.0
    for idx in reversed(retained):
        element = page[idx]
        score = (
            0
            if element.tag == "a" or element.content in ignored_hashes
            else scores[idx]
        )
        is_container = idx in block_parents and element.tag not in (
            "ul",
            "ol",
            "dl",
            *PARAGRAPH_TAGS,
        )
        weighted_score = score * (2 if idx in h1_parents else 1)
        if is_container and weighted_score >= best_score:
            best, best_score = idx, weighted_score
        scores[element.parent] += score / 2 if is_container else score
    return best


def _find_content_root(
    page: list[Element], main_idx: int, removed: Collection[int]
) -> int:
    """Return the innermost container with the main element's first heading and most of its prose.

    A container with a sibling of the same type is treated as a section, not as the root.
    """
    headings = (
        i
        for i in iter_retained_elements(page, removed, main_idx)
        if page[i].tag in HEADING_TAGS
    )
    root = main_idx

    def get_signature(container: Element) -> tuple[str, str]:
        return container.tag, (
            ""
            if container.tag == "section"
            else container.label.partition("#")[0].strip()
        )

    for idx in sorted(
        i for i in find_ancestors(page, [next(headings, main_idx)]) if i > main_idx
    ):
        container = page[idx]
        siblings = (
            page[i] for i in page[root].children if isinstance(i, int) and i != idx
        )
        if 3 * container.prose <= 2 * page[main_idx].prose or get_signature(
            container
        ) in map(get_signature, siblings):
            break
        root = idx
    return root


def locate_article(
    page: list[Element],
    removed: Collection[int],
    template_hashes: Collection[bytes] = (),
) -> ArticleLocation:
    """Find the article outside the removed subtrees.

    Semantic markup takes precedence. The first fallback is the site's usual article path, if its
    ``article_path_hash`` is in ``template_hashes``; the second is the block with the densest prose.
    """
    retained = list(iter_retained_elements(page, removed))
    headlines = [
        i
        for i in retained
        if page[i].tag == "h1" and page[i].content not in template_hashes
    ]
    h1_ancestors = find_ancestors(page, headlines)
    retained_set = set(retained)
    retained_prose = page[0].prose - sum(
        page[i].prose for i in removed if page[i].parent in retained_set
    )
    for predicate in (is_article, is_main):
        matches = [idx for idx in retained if predicate(page[idx])]
        frames = [idx for idx in matches if idx in h1_ancestors]
        if matches and not frames:
            is_large = (
                not headlines
                or 3 * sum(page[i].prose for i in matches) >= retained_prose
            )
            frames = matches + headlines[:1] if is_large else []
        if frames:
            content_roots = [
                _find_content_root(page, i, removed) if is_main(page[i]) else i
                for i in frames
            ]
            return ArticleLocation(content_roots, frames)

    candidates = [
        idx for idx in retained if article_path_hash(page[idx]) in template_hashes
    ]
    candidates = [idx for idx in candidates if page[idx].content not in template_hashes]
    best = page[
        (
            candidates[0]
            if candidates
            else _find_densest_block(page, retained, template_hashes)
        )
    ]
    parts = [idx for idx in retained if page[idx].place == best.place]
    return (
        ArticleLocation(parts, parts)
        if h1_ancestors & set(parts)
        else ArticleLocation(parts + headlines[:1], [0])
    )


def article_path_hash(element: Element) -> bytes:
    """Return a hash that marks the element's DOM path as a page's article location."""
    return element.place[::-1]
