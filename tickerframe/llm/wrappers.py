"""Wrapper induction: union-free regular expressions over a site's page tokens (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is aligned with pages or other wrappers one at a time, and is generalised at each mismatch. Text that
differs becomes a data field, an element missing on one side becomes optional, and elements that repeat or change
order become a repeated group. A page is then matched against the expression from left to right. Its article is the
element or repeated group whose data fields contain the most text, from the first field value to the last.

All traversals are iterative, so pages may be nested to any depth. A wrapper records every token it encounters.
"""

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from tickerframe.llm.html_tokens import HEADINGS, LINK, TEXT, Node

# A position is part of the template if it has at most this many distinct texts, averaging two or more pages each.
_MAX_ROTATING_TEXTS = 8
# A paragraph adjacent to the article text must appear on every page, and at least this many, to count as template.
_MIN_PAGES_FOR_PARAGRAPH = 4
# Score multiplier for text inside an article or main element, applied again for text right after the headline.
_SCORE_BOOST = 3
_PROSE_TAGS = HEADINGS | frozenset(
    [TEXT, LINK, *"blockquote dl figure ol p pre table ul".split()]
)
_STRUCTURAL_TAGS = frozenset("article div h1 p section".split())
_ARTICLE_LABEL = re.compile(r"main(\..*)?|\w+\.(article|entry|post|story)(\..*)?")


@dataclass
class Pattern:
    """A wrapper token, observed ``count`` times across ``parents`` instances of its parent element.

    ``groups`` is the expression for an element's content: a sequence of groups, each mapping labels to pattern
    indices. A group with several labels is repeated. For text tokens, ``texts`` and ``pages`` hold bounded sets of
    text and page hashes, and ``always`` holds the hashes of the texts found on every page.
    """

    count: int = 0
    parents: int = 0
    chars: int = 0
    texts: set[int] = field(default_factory=set)
    pages: set[int] = field(default_factory=set)
    always: set[int] = field(default_factory=set)
    groups: list[dict[str, int]] = field(default_factory=list)

    def is_template(self, text: str, min_pages: int = 2) -> bool:
        """Return whether ``text`` at this position is part of the site's template rather than a data field value."""
        is_rotating = len(self.texts) <= _MAX_ROTATING_TEXTS and len(
            self.pages
        ) >= 2 * len(self.texts)
        return len(self.pages) >= min_pages and (
            is_rotating or bool(self.always) and _hash(text) in self.always
        )

    def add_counts(self, other: "Pattern") -> None:
        """Merge in the statistics of another pattern for the same token."""
        if other.chars:
            self.always = self.always & other.always if self.count else other.always
            self.texts = set(
                sorted(self.texts | other.texts)[: _MAX_ROTATING_TEXTS + 1]
            )
            self.pages = set(
                sorted(self.pages | other.pages)[: 2 * _MAX_ROTATING_TEXTS]
            )
        self.count += other.count
        self.parents += other.parents
        self.chars += other.chars


class Wrapper:
    """A wrapper induced from the pages and wrappers aligned with it. ``patterns[0]`` is the page root."""

    def __init__(self):
        self.patterns = [Pattern()]
        self._group_numbers: list[dict[str, int]] = [{}]

    def align_page(self, page: Node) -> None:
        """Generalise the wrapper to match ``page``. Pages with identical text count as one distinct page."""
        self._align(_extract_patterns(page))

    def align_json(self, document: str) -> "Wrapper":
        """Generalise the wrapper to match everything that a serialised wrapper matches."""
        self._align(
            [
                Pattern(*record[:3], *map(set, record[3:6]), record[6])
                for record in json.loads(document)
            ]
        )
        return self

    def to_json(self) -> str:
        """Serialise the wrapper to JSON that can be stored and passed to :meth:`align_json`."""
        return json.dumps(
            [list(vars(pattern).values()) for pattern in self.patterns], default=sorted
        )

    def expression(self) -> str:
        """Render the wrapper as a human-readable regular expression."""
        fragments, stack = [], [self.patterns[0]]
        while stack:
            if isinstance(item := stack.pop(), str):
                fragments.append(item)
            else:
                stack += reversed(list(self._spell(item)))
        return "".join(fragments)

    def main_text(self, page: Node) -> str:
        """Extract a page's article text, including everything between its first and last block of variable text."""
        regions = self._match(page)
        _score_regions(regions)
        body = max(regions, key=lambda region: region.score)
        parts, has_article_tag = body.article_parts()
        # Avoid trimming articles as template text when a site repeats the same few articles across pages.
        is_mostly_variable = 2 * sum(part.template_chars for part in parts) < sum(
            part.node.prose_chars for part in parts
        )
        blocks = _extract_prose_blocks(parts)
        should_trim = is_mostly_variable and not has_article_tag
        article_indices = [
            index
            for index, block in enumerate(blocks)
            if block.is_article(parts[0].parent, should_trim)
        ]
        blocks = (
            blocks[article_indices[0] : article_indices[-1] + 1]
            if article_indices
            else []
        )
        if not any(block.node.has_headline for block in blocks):
            ancestors = set(body.lineage())
            preceding = regions[: regions.index(body)]
            blocks[:0] = [
                region
                for region in preceding
                if region.is_headline() and region not in ancestors
            ][-1:]
        return "\n".join(
            node.text for block in blocks for node in block.node.walk() if node.text
        )

    def _align(self, source_patterns: list[Pattern]) -> None:
        stack = [(0, source_patterns[0])]
        while stack:
            pattern_index, source = stack.pop()
            target, positions, reindexed_groups = (
                self.patterns[pattern_index],
                self._group_numbers[pattern_index],
                [],
            )
            target.add_counts(source)
            for group in source.groups:
                indices = {
                    label: (
                        target.groups[positions[label]][label]
                        if label in positions
                        else self._add()
                    )
                    for label in group
                }
                stack += [
                    (indices[label], source_patterns[child_index])
                    for label, child_index in group.items()
                ]
                reindexed_groups.append(indices)
            if not _matches_group_order(reindexed_groups, positions):
                target.groups = _merge_overlapping_groups(
                    _interleave(target.groups, reindexed_groups)
                )
                self._group_numbers[pattern_index] = _index_groups_by_label(
                    target.groups
                )

    def _add(self) -> int:
        self.patterns.append(Pattern())
        self._group_numbers.append({})
        return len(self.patterns) - 1

    def _match(self, page: Node) -> list["_Region"]:
        """Return the page's regions in document order. A node that fits no remaining group is left unmatched."""
        regions, stack = [], [(_Region(page, None), 0)]
        while stack:
            region, pattern_index = stack.pop()
            regions.append(region)
            pattern = (
                Pattern() if pattern_index is None else self.patterns[pattern_index]
            )
            positions = (
                {} if pattern_index is None else self._group_numbers[pattern_index]
            )
            if region.node.text:
                region.weigh(pattern)
            cursor, child_matches = 0, []
            for node in region.node.children:
                child, child_index = region.add_child(node), None
                if positions.get(node.label, -1) >= cursor:
                    child.group = cursor = positions[node.label]
                    child_index = pattern.groups[cursor][node.label]
                    token = self.patterns[child_index]
                    child.is_repeated = (
                        len(pattern.groups[cursor]) > 1 or token.count > token.parents
                    )
                child_matches.append((child, child_index))
            stack += reversed(child_matches)
        return regions

    def _spell(self, pattern: Pattern) -> Iterator[str | Pattern]:
        """Yield an element's content as expression fragments and child patterns that still need rendering."""
        for group in pattern.groups:
            yield "(" * (len(group) > 1)
            for label, child_index in group.items():
                child = self.patterns[child_index]
                quantifier = ["", "?", "+", "*"][
                    (child.parents < pattern.count) + 2 * (child.count > child.parents)
                ]
                quantifier = "?" if len(group) > 1 else quantifier
                leaf_label = (
                    "#constant"
                    if len(child.texts) == 1 and len(child.pages) > 1
                    else label
                )
                token = (
                    [f"<{label.partition('>')[0]}>", child, "</>"]
                    if child.groups
                    else [leaf_label]
                )
                yield from ["(", *token, ")", quantifier] if quantifier else token
            yield ")+" * (len(group) > 1)


@dataclass(eq=False)
class _Region:
    """A page node matched to a ``group`` of the expression. ``weight`` measures its typical amount of variable text."""

    node: Node
    parent: "_Region | None"
    in_header: bool = False
    in_main: bool = False
    group: int | None = None
    is_repeated: bool = False
    children: list["_Region"] = field(default_factory=list)
    weight: float = 0
    score: float = 0
    template_chars: int = 0
    is_variable: bool = False
    is_well_known: bool = True
    has_structure: bool = False

    def add_child(self, node: Node) -> "_Region":
        in_header = self.in_header or self.node.tag == "header"
        self.children.append(
            _Region(
                node,
                self,
                in_header,
                self.in_main or self.node.tag in ("article", "main"),
            )
        )
        return self.children[-1]

    def weigh(self, pattern: Pattern) -> None:
        """Classify and weight a text block. Header text is assumed to be the site name unless it varies."""
        text = self.node.text
        self.is_variable = not pattern.is_template(text) and (
            not self.in_header or len(pattern.texts) > 1
        )
        self.is_well_known = not self.is_variable and pattern.is_template(
            text, _MIN_PAGES_FOR_PARAGRAPH
        )
        if not self.is_variable:
            self.template_chars = self.node.prose_chars
        elif self.node.tag == TEXT:
            self.weight = (
                pattern.chars / pattern.count if pattern.count else len(text)
            ) * (_SCORE_BOOST if self.in_main else 1)

    def rate(self, boost: int) -> None:
        """Score direct paragraphs in full and other children at half. Repeated records, like comments, are averaged."""
        label_counts = Counter(child.node.label for child in self.children)
        for child in self.children:
            if not child.has_structure and (
                child.node.tag in _PROSE_TAGS or child.is_repeated
            ):
                self.score += boost * child.weight
            else:
                self.score += child.score / 2 / label_counts[child.node.label]

    def lineage(self) -> Iterator["_Region"]:
        region = self
        while region:
            yield region
            region = region.parent

    def is_headline(self) -> bool:
        return self.node.tag == "h1" and self.is_variable

    def article_parts(self) -> tuple[list["_Region"], bool]:
        """Return the siblings that form the article around this region, and whether an article tag encloses them.

        Without explicit article markup, fall back to the repeated group with most of the text and its adjacent prose.
        """
        ancestors = list(self.lineage())
        tag_matches = [region for region in ancestors if region.node.tag == "article"]
        label_matches = [
            region
            for region in ancestors
            if _ARTICLE_LABEL.fullmatch(region.node.label)
        ]
        if containers := tag_matches or [
            region for region in label_matches if region.node.has_headline
        ]:
            return containers[0].children, bool(tag_matches)
        if self.is_repeated:
            siblings, groups = self.parent.children, {self.group}
        else:
            weights = Counter()
            for child in self.children:
                weights[child.group] += child.weight * child.is_repeated
            siblings, groups = self.children, {
                group for group, weight in weights.items() if 2 * weight > self.weight
            }
        indices = [
            index
            for index, part in enumerate(siblings)
            if part.group in groups or part.node.tag in _PROSE_TAGS
        ]
        return siblings[indices[0] : indices[-1] + 1] if groups else siblings, False

    def is_article(self, container: "_Region", drop_template_paragraphs: bool) -> bool:
        """Return whether this prose block belongs to the article in ``container``, even as its first or last block."""
        tag = self.node.tag
        if self.weight or container.weight and not self.parent.weight:
            return bool(self.weight) or self.is_headline()
        is_plain = self.node.label == tag and (
            tag in ("p", "h1") or self.template_chars > 0
        )
        return (
            tag in HEADINGS - {"h1"}
            or is_plain
            and not (self.is_well_known and drop_template_paragraphs)
        )


def _score_regions(regions: list[_Region]) -> None:
    for region in regions[:0:-1]:
        parent = region.parent
        parent.weight += region.weight
        parent.template_chars += region.template_chars
        parent.is_variable |= region.is_variable
        parent.is_well_known &= region.is_well_known
        parent.has_structure |= (
            region.has_structure or region.node.tag in _STRUCTURAL_TAGS
        )
    after_headline, lead_containers = False, set()
    for region in regions:
        if region.is_headline():
            after_headline = True
        elif region.node.tag == "p" and region.weight and after_headline:
            lead_containers.add(region.parent)
            after_headline = False
    for region in reversed(regions):
        if region.children:
            region.rate(_SCORE_BOOST if region in lead_containers else 1)


def _extract_prose_blocks(parts: list[_Region]) -> list[_Region]:
    """Return prose blocks in document order, skipping likely boilerplate containers that have no variable text."""
    blocks, stack = [], parts[::-1]
    while stack:
        region = stack.pop()
        if region.node.tag in _PROSE_TAGS and not (
            region.node.tag == "table" and region.has_structure
        ):
            blocks.append(region)
        elif (
            region.weight or not region.node.is_doubtful or region.node.tag == "section"
        ):
            stack += reversed(region.children)
    return blocks


def _extract_patterns(page: Node) -> list[Pattern]:
    """Build the wrapper for a single page, with one pattern for all nodes that share a label path."""
    page_hash = _hash("".join(node.text for node in page.walk() if node.tag == TEXT))
    patterns, queue = [], [([page], 0)]
    while len(patterns) < len(queue):
        instances, n_parents = queue[len(patterns)]
        if instances[0].text:
            text_hashes = {_hash(node.text) for node in instances}
            n_chars = sum(len(node.text) for node in instances)
            patterns.append(
                Pattern(
                    len(instances),
                    n_parents,
                    n_chars,
                    text_hashes,
                    {page_hash},
                    text_hashes,
                )
            )
            continue
        groups, children_by_label, parent_counts = [], {}, Counter()
        for node in instances:
            for child in node.children:
                children_by_label.setdefault(child.label, []).append(child)
        indices = {
            label: index
            for index, label in enumerate(children_by_label, start=len(queue))
        }
        for labels, count in Counter(
            tuple(child.label for child in node.children) for node in instances
        ).items():
            parent_counts.update(dict.fromkeys(labels, count))
            groups = _merge_overlapping_groups(
                _interleave(groups, [{label: indices[label]} for label in labels])
            )
        patterns.append(Pattern(len(instances), n_parents, groups=groups))
        queue += [
            (nodes, parent_counts[label]) for label, nodes in children_by_label.items()
        ]
    return patterns


def _index_groups_by_label(groups: list[dict]) -> dict[str, int]:
    """Map each label to the index of the last group that contains it."""
    return {label: index for index, group in enumerate(groups) for label in group}


def _matches_group_order(groups: list[dict], positions: dict[str, int]) -> bool:
    """Return whether each group's labels map to a single index in ``positions``, in non-decreasing order."""
    cursor = 0
    for group in groups:
        position, *other_positions = {positions.get(label, -1) for label in group}
        if other_positions or position < cursor:
            return False
        cursor = position
    return True


def _interleave(target_groups: list[dict], source_groups: list[dict]) -> list[dict]:
    """Merge two sequences, inserting each source group right after the last target group it matches."""
    positions = _index_groups_by_label(target_groups)
    merged = []
    start = 0
    for group in source_groups:
        end = max(start, *(positions.get(label, -1) + 1 for label in group))
        merged += [*target_groups[start:end], group]
        start = end
    return merged + target_groups[start:]


def _merge_overlapping_groups(groups: list[dict]) -> list[dict]:
    """Merge all groups from the first to the last occurrence of a label into one."""
    last_positions = _index_groups_by_label(groups)
    merged = []
    end = -1
    for index, group in enumerate(groups):
        if index > end:
            merged.append({})
        merged[-1].update(group)
        end = max(end, *(last_positions[label] for label in group))
    return merged


def _hash(text: str) -> int:
    return zlib.crc32(text.encode())
