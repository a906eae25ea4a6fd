"""Parse an HTML page into a tree of tokens: nested block elements and the text blocks between them."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT, LINK = "#text", "#link"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags that do not end a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture "
    "q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split()
)
# Tags that end a text block without opening an element.
_BREAK_TAGS = frozenset(
    "area base body br col embed head hr html link meta param track".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# Tags and class/id/role keywords that mark an element as boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "aside breadcrumb breadcrumbs comment comments complementary consent contentinfo dialog footer gdpr masthead modal "
    "nav navbar navigation newsletter pagination popup sidebar signup subscribe toolbar topbar".split()
)
# Keywords used for both boilerplate and article content, such as 'related-work' or 'share-price'.
_AMBIGUOUS_WORDS = frozenset(
    "alert banner cookie cookies copyright disclaimer discussion foot menu notice recommended related replies reply "
    "respond search share social trending".split()
)
# Modifier classes such as 'has-sidebar' or 'tag-social' describe the article and do not indicate boilerplate.
_MODIFIER = re.compile(r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe|select|svg)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Node:
    """An element or text block. An extraction wrapper treats nodes with the same ``label`` as the same token.

    ``prose_chars``, ``has_headline`` and ``has_main`` are aggregated over the node and its descendants.
    """

    tag: str
    label: str
    text: str = ""
    is_furniture: bool = False
    is_doubtful: bool = False
    prose_chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    children: list["Node"] = field(default_factory=list)

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack += reversed(nodes[-1].children)
        return nodes


def parse_page(source: str) -> Node:
    """Parse HTML into a tree, dropping scripts, styles, hidden or empty elements, and marked boilerplate.

    Malformed markup never raises: unclosed elements end with their parent, and unmatched end tags only end a block.
    """
    root = Node("page", "page")
    stack, open_tags = [("page", root)], Counter()
    text_buffer, link_chars, in_link, suppressed_tags = [], 0, False, []

    def flush_text_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            node_type = (
                LINK
                if 3 * link_chars > 2 * (len(text) - text.count(" ") - text.count("|"))
                else TEXT
            )
            stack[-1][1].children.append(Node(node_type, node_type, text))
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        open_tags[stack[-1][0]] -= 1
        return stack.pop()[0]

    parts = [*_MARKUP.split(source), None, "", "html", ""]
    for text, closing, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text and not suppressed_tags:
            text_buffer.append(
                html.unescape(re.sub(r"&#\d{20,};?", "\ufffd", text))
                if "&" in text
                else text
            )
            link_chars += len("".join(text_buffer[-1].split())) if in_link else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            in_link = not closing if tag == "a" else in_link
            if closing and tag in suppressed_tags:
                suppressed_tags.pop()
            elif not closing and (
                tag in suppressed_tags
                or not suppressed_tags
                and _suppresses_text(tag, attributes)
            ):
                suppressed_tags.append(tag)
            continue
        if text_buffer:
            flush_text_block()
            in_link = False
        suppressed_tags.clear()
        if closing:
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag not in _BREAK_TAGS:
            while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                close_element()
            element, is_hidden = _build_element(tag, attributes)
            if not is_hidden:
                stack[-1][1].children.append(element)
            stack.append((tag, element))
            open_tags[tag] += 1
    _prune_and_annotate(root)
    _drop_boilerplate(root)
    _prune_and_annotate(root)
    return root


def _parse_attributes(attributes: str) -> tuple[list[str], set[str], bool]:
    """Return an element's class/id/role names with digits masked, their keywords, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    names = re.sub(r"\d+|(?<=[a-z])(?=[A-Z])", "-", raw).lower().split()
    names = [name for name in names if not _MODIFIER.search(name)]
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", "").lower())
    )
    # Skip generated names such as 'x3ad9f', which contain no real keywords.
    semantic = [
        name
        for name in raw.split()
        if not re.search(r"\d[a-zA-Z]", name) and not _MODIFIER.search(name)
    ]
    return (
        names,
        {
            word.lower()
            for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", " ".join(semantic))
        },
        is_hidden,
    )


def _suppresses_text(tag: str, attributes: str) -> bool:
    if tag in ("img", "input", "source", "wbr") or not re.search(
        r"(?i)class|hidden|style", attributes
    ):
        return tag == "button"
    _, words, is_hidden = _parse_attributes(attributes)
    return tag == "button" or is_hidden or not words.isdisjoint(_ADVERT_WORDS)


def _build_element(tag: str, attributes: str) -> tuple[Node, bool]:
    names, words, is_hidden = (
        _parse_attributes(attributes) if attributes else ([], set(), False)
    )
    if re.fullmatch(r"h\d", tag):
        # A heading's id repeats its text and does not indicate its role.
        return Node(tag, tag), is_hidden
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )
    kind = "header" if "header" in words and tag == "div" else tag
    is_ambiguous = not words.isdisjoint(_AMBIGUOUS_WORDS)
    return (
        Node(
            kind,
            ".".join([tag, *names[:2]]),
            is_furniture=is_boilerplate,
            is_doubtful=is_ambiguous,
        ),
        is_hidden,
    )


def _prune_and_annotate(root: Node) -> None:
    """Drop empty elements and compute subtree statistics, bottom-up."""
    for node in reversed(root.walk()):
        node.prose_chars = len(node.text) if node.tag == TEXT else 0
        if node.text:
            continue
        node.children = [
            child for child in node.children if child.text or child.children
        ]
        node.has_headline, node.has_main = node.tag == "h1", node.tag == "main"
        for child in node.children:
            node.prose_chars += child.prose_chars
            node.has_headline |= child.has_headline
            node.has_main |= child.has_main
        if node.children and (name := node.label.partition(">")[0]) in (
            "div",
            "section",
            "table",
            "tbody",
            "tr",
            "td",
        ):
            # Disambiguate unnamed containers by the two innermost tokens that follow their start tag.
            node.label = ">".join([name, *node.children[0].label.split(">")[-2:]])


def _drop_boilerplate(root: Node) -> None:
    stack = [(root, False)]
    while stack:
        node, in_article = stack.pop()
        if node.tag == "header" and in_article:
            node.tag = "div"
        elif node.tag == "header":
            node.children = [
                descendant for descendant in node.walk() if descendant.tag == "h1"
            ][:1]
        if any(child.is_furniture or child.is_doubtful for child in node.children):
            node.children = _non_boilerplate_children(node, root.prose_chars)
        in_article = in_article or node.tag in ("article", "main")
        stack += [(child, in_article) for child in node.children if not child.text]


def _non_boilerplate_children(parent: Node, page_chars: int) -> list[Node]:
    """Filter out boilerplate, keeping ambiguous children between paragraphs and an article's own <p> or <section>."""
    prose_indices = [
        i
        for i, child in enumerate(parent.children)
        if child.label in ("p", TEXT, *HEADINGS)
    ] or [0]

    def should_keep(i: int, child: Node) -> bool:
        in_body = (
            prose_indices[0] < i < prose_indices[-1]
            or parent.tag == "article"
            and child.tag in ("p", "section")
        )
        # Some sites wrap the whole page, including the headline, in a form or a misleadingly named element.
        wraps_page = (
            child.has_headline or child.has_main
        ) and 2 * child.prose_chars > page_chars
        return (
            wraps_page or not child.is_furniture and (in_body or not child.is_doubtful)
        )

    return [child for i, child in enumerate(parent.children) if should_keep(i, child)]
