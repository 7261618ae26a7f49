"""A lenient HTML parser that builds a tree of visible elements and hashes every subtree.

All traversals are iterative, so deeply nested pages cannot overflow the stack.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from xxhash import xxh3_64_digest

# HTML tags grouped by behaviour: paragraphs, other blocks, void elements and formatting.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd pre blockquote figcaption caption".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " hr legend main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset("b i u em strong font".split())

# The open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Matches a comment, a non-rendered element, a tag or a declaration. Each may run to the end of the
# input, so that a match never fails late and the scan stays linear.
_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:--!?>|\Z)
    |(script|style|title|textarea|iframe|noscript|noembed|noframes)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_STRIP_DIGITS = str.maketrans("", "", "0123456789")


def _build_label(raw_attrs: str) -> str:
    """Build an element's label from its classes, role, hidden state and #id, without digits."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
    }
    parts = attrs.get("class", "").split()
    parts += [f"{name}={attrs[name]}" for name in ("role", "itemprop") if name in attrs]
    if "hidden" in attrs or _INVISIBLE_STYLE.search(attrs.get("style", "")):
        parts.append("[hidden]")
    if "id" in attrs:
        parts.append(f"#{attrs['id']}")
    return " ".join(parts).translate(_STRIP_DIGITS)


class Element:
    """An HTML element. ``children`` holds text nodes and the indices of child elements.

    Three hashes identify it: ``place`` covers its path from the root, ``content`` the tags and text
    of its subtree, and ``layout`` its path and descendant tag structure, ignoring text and
    repetition. ``chars`` is its text length, and ``prose`` is its text length excluding links.
    """

    __slots__ = (
        "tag label parent children end place content shape layout chars prose".split()
    )

    def __init__(self, tag: str, label: str, parent: int):
        self.tag = tag
        self.label = label
        self.parent = parent
        self.children: list[str | int] = []


def _parse_elements(html: str) -> list[Element]:
    nodes = [Element("body", "", 0)]
    stack = [0]
    blocks = [0]
    open_tags = defaultdict(list)

    def close_element(index: int) -> None:
        while stack[-1] >= index:
            open_tags[nodes[stack.pop()].tag].pop()
        while blocks[-1] >= index:
            blocks.pop()

    tokens = iter(["", "", "", "", *_MARKUP.split(html.removeprefix("\ufeff"))])
    for _, slash, tag, raw_attrs, text in zip(*[tokens] * 5):
        tag = (tag or "").lower()
        if tag == "br":
            nodes[stack[-1]].children.append(" ")
        elif slash and open_tags[tag]:
            # A misnested formatting end tag must not close a block that was opened inside it.
            if tag not in FORMATTING_TAGS or open_tags[tag][-1] > blocks[-1]:
                close_element(open_tags[tag][-1])
        elif tag == "p" or not (slash or tag in ("", "html", "head", "body")):
            while tag in BLOCK_TAGS and nodes[blocks[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                close_element(blocks[-1])
            index = len(nodes)
            nodes[stack[-1]].children.append(index)
            is_plain_link = (
                tag == "a" and raw_attrs.count("=") == 1 and "href" in raw_attrs
            )
            label = _build_label(raw_attrs) if raw_attrs and not is_plain_link else ""
            nodes.append(Element(tag, label, stack[-1]))
            is_self_closing = tag not in BLOCK_TAGS and raw_attrs[-2:] in (
                "/",
                " /",
                '"/',
                "'/",
            )
            if not (slash or is_self_closing or tag in VOID_TAGS):
                stack.append(index)
                open_tags[tag].append(index)
                if tag in BLOCK_TAGS:
                    blocks.append(index)
        if text:
            nodes[stack[-1]].children.append(_decode_entities(text))
    return nodes


def _decode_entities(text: str) -> str:
    """Decode character references, truncating very long numbers that Python would reject."""
    if "&" not in text:
        return text
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def parse(html: str) -> list[Element]:
    """Return elements in document order, body first. ``end`` is a subtree's exclusive end index."""
    nodes = _parse_elements(html)
    nodes[0].place = b""
    unlabelled_counts: dict[tuple, int] = defaultdict(int)
    for element in nodes[1:]:
        path_segment = f"{element.tag} {element.label}"
        if not element.label and element.tag in ("div", "section", "td"):
            unlabelled_counts[element.parent, element.tag] += 1
            path_segment += str(unlabelled_counts[element.parent, element.tag])
        element.place = xxh3_64_digest(
            nodes[element.parent].place + path_segment.encode()
        )

    for index, element in reversed(list(enumerate(nodes))):
        contents = [element.tag.encode()]
        shapes = set()
        chars = 0
        prose = 0
        end = index + 1
        for child in element.children:
            if isinstance(child, str):
                text = child.strip()
                chars = chars + len(text)
                prose = prose + len(text)
                contents += [text.encode()] if text else []
            else:
                subtree = nodes[child]
                chars = chars + subtree.chars
                prose = prose + subtree.prose
                end = subtree.end
                contents.append(subtree.content)
                shapes.add(subtree.shape)
        element.chars, element.prose, element.end = (
            chars,
            0 if element.tag == "a" else prose,
            end,
        )
        element.content = xxh3_64_digest(b"\0".join(contents))
        element.shape = xxh3_64_digest(b"\0".join([contents[0], *sorted(shapes)]))
        element.layout = xxh3_64_digest(element.place + element.shape)
    return nodes


def extract_text_blocks(
    nodes: list[Element], removed: set[int], skip_text: set[int]
) -> list[str]:
    """Return the non-empty text blocks.

    Omits the whole subtree of ``removed`` elements and the direct text of ``skip_text`` elements.
    """
    blocks, stack = [[]], [0]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            blocks[-1].append(item)
        elif item is None:
            blocks.append([])
        else:
            children = () if item in removed else nodes[item].children
            if item in skip_text:
                children = [child for child in children if not isinstance(child, str)]
            boundary = [None] if nodes[item].tag in BLOCK_TAGS else []
            stack += [*boundary, *reversed(children), *boundary]
    return [
        text for parts in blocks if parts and (text := " ".join("".join(parts).split()))
    ]
