"""Extract the main text of web pages by tag-path ratios.

The paragraphs of an article share the same root-to-leaf tag path, and that path has more text
and punctuation than those of menus, notices or comments (Wu et al., "Web news extraction via path
ratios", 2013). Each page's text is aggregated per path, the path's ratios are fused into one score,
scores are smoothed between neighbouring paths, and the nodes of high-scoring paths are kept.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from logweir.llm.batches import sliced_udf
from logweir.llm.html_blocks import HEADING_TAGS, Block, Element, Page

# Tags that structure body text rather than page layout.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table tbody td tfoot "
    "th thead tr ul".split()
)
# Tags and class, id or role tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
_ADVERT_WORDS = frozenset(
    "ad adbox ads adsbygoogle adsense adslot advert advertisement advertising adverts sponsor "
    "sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _COMMENT_WORDS).union(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog foot footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related share sharing side sidebar signup "
    "social subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Body text elements that often have their own wrapper element.
_INSET_TAGS = frozenset("blockquote figure pre table".split())

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names that do not indicate a role: modifiers like has-sidebar and generated names like 3ad9f.
_IGNORED_NAME = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|\b(?=[^\W_]*\d[a-z])[^\W_]+"
)
_PUNCTUATION = re.compile("[.,;:!?。，、；：！？،؟।]")

# Score multipliers for paths in an article, in another content container, and near a headline.
_ARTICLE_WEIGHT = 8
_CONTENT_WEIGHT = 2
_HEADLINE_WEIGHT = 5
# Neighbourhood size, both in following text nodes and in enclosing frames.
_MAX_FRAME_DISTANCE = 3


@dataclass(eq=False)
class _Path:
    """A tag path with aggregate statistics for its text nodes.

    Paths that differ only in their prose tags share a ``frame``, the path of their nearest layout
    element. ``weight`` is a score multiplier derived from the markup, 0 for boilerplate. ``story``
    is the enclosing article or, if there is none, the outermost content container.
    """

    tag: str
    weight: float
    parent: "_Path | None" = None
    frame: "_Path | None" = None
    story: "_Path | None" = None
    length: int = 0
    linked: int = 0
    punctuation: int = 0
    runs: int = 0
    holders: set[int] = field(default_factory=set)

    def fused_ratio(self) -> float:
        """Return the weighted geometric mean of text and punctuation counts per parent and per run.

        This penalizes reader comments: their total text is long, but each has its own parent
        element and is separated from the next by nodes on other paths.
        """
        chars = self.length - self.linked
        punct = self.punctuation + 1
        num_parents = len(self.holders)
        num_runs = min(self.runs, len(self.holders))
        ratios = (
            chars / num_parents,
            punct / num_parents,
            chars / num_runs,
            punct / num_runs,
        )
        return self.weight * math.prod(ratios) ** (1 / len(ratios))

    def is_marked(self) -> bool:
        """Return whether the markup identifies the path as content or a headline."""
        return self.weight > 1 or self.weight > 0 and self.tag == "h1"

    def outer_frames(self) -> Iterator["_Path"]:
        """Yield the path's frame and its nearest ancestor frames, innermost first."""
        frame = self.frame
        for _ in range(_MAX_FRAME_DISTANCE):
            yield frame
            frame = frame.parent.frame if frame.parent else frame


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.5,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with each page's :func:`main_text`, without a shuffle.

    Null, empty and boilerplate-only HTML produce an empty string. Pages are parsed in full
    regardless of length or nesting depth, and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "", threshold) for html in batch.to_pylist()], "string"
        )

    html = make_valid_utf8(html_column)
    return pages.withColumn(text_column, sliced_udf(extract_batch, "string")(html))


def main_text(html: str, threshold: float = 0.5) -> str:
    """Return the space-joined text of blocks scoring at least ``threshold`` times the top score."""
    page = Page(html, omit_inline=_is_advert)
    blocks = list(_drop_comment_sections(page))
    wrappers = _find_wrappers(page)
    paths, path = _tag_paths(page, wrappers), None
    if not any(paths[block.element].is_marked() for block in blocks):
        if article_wrappers := _find_main_article_wrappers(page):
            paths = _tag_paths(page, wrappers | article_wrappers)
    for block in blocks:
        previous, path = path, paths[block.element]
        path.runs += path is not previous
        path.length += len(block.text)
        path.linked += block.linked
        path.punctuation += len(_PUNCTUATION.findall(block.text))
        path.holders.add(page.elements[block.element].parent)
    candidates = [
        block for block in blocks if _is_content_candidate(block, paths[block.element])
    ]
    scores = _smoothed_scores([paths[block.element] for block in candidates])
    min_score = threshold * max(scores, default=0)
    content_blocks = [
        block for block, score in zip(candidates, scores) if score >= min_score
    ]
    return " ".join(block.text for block in _trim_boilerplate(content_blocks, page))


def _trim_boilerplate(blocks: list[Block], page: Page) -> list[Block]:
    """Drop breadcrumbs before the headline and trailing headings whose content was filtered out."""
    tags = [page.elements[block.element].tag for block in blocks]
    start = int(tags[1:2] == ["h1"] and 2 * blocks[0].linked > len(blocks[0].text))
    stop = len(blocks)
    last_child = {element.parent: index for index, element in enumerate(page.elements)}
    while stop > start + 1 and tags[stop - 1] in HEADING_TAGS:
        heading = blocks[stop - 1].element
        if last_child[page.elements[heading].parent] == heading:
            break
        stop -= 1
    return blocks[start:stop]


def _drop_comment_sections(page: Page) -> Iterator[Block]:
    """Yield blocks, skipping headings such as "3 Comments" and the rest of their parent element.

    A single-word heading followed by a sibling block is treated as a regular section and kept.
    """
    elements, comment_range = page.elements, range(0)
    last_descendant = list(range(len(elements)))
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        last_descendant[parent] = max(last_descendant[parent], last_descendant[index])
    for block, next_block in pairwise(page.blocks + page.blocks[-1:]):
        tag, _, parent, _ = elements[block.element]
        if block.element in comment_range:
            continue
        is_comment_heading = (
            tag in HEADING_TAGS
            and tag != "h1"
            and _COMMENTS_HEADING.fullmatch(block.text)
        )
        if is_comment_heading and not (
            block.text.isalpha() and elements[next_block.element].parent == parent
        ):
            comment_range = range(parent, last_descendant[parent] + 1)
        else:
            yield block


def _tag_paths(page: Page, wrappers: set[int]) -> list[_Path]:
    """Return the tag path of each element.

    Layout elements are keyed by class. Articles and classless containers with multiple nodes are
    keyed by element index, so that unnamed page columns are not merged into one path.
    """
    root = _Path("", 1)
    root.frame = root
    child_counts = Counter(element.parent for element in page.elements)
    inset_wrappers = {
        e.parent
        for e in page.elements
        if e.tag in _INSET_TAGS and child_counts[e.parent] == 1
    }
    headline_parents = {e.parent for e in page.elements if e.tag == "h1"}
    stories = {
        i for i in headline_parents if page.elements[i].tag in ("div", "section")
    }
    node_counts = _subtree_totals(page, lambda block: 1)
    paths, paths_by_key = [root], {}
    for index, element in enumerate(page.elements[1:], start=1):
        parent = paths[element.parent]
        tag = element.tag
        css_class = element.attributes.get("class")
        is_standalone = node_counts[index] > 1 or "id" in element.attributes
        is_layout_cell = tag == "td" and (
            index in child_counts or is_standalone or bool(css_class)
        )
        in_story = parent.weight == _ARTICLE_WEIGHT or element.parent in stories
        is_inset = tag == "div" and index in inset_wrappers and in_story
        is_layout = tag not in _PROSE_TAGS and not is_inset or is_layout_cell
        is_content_section = tag == "section" and parent.weight > 1
        is_column = (
            tag == "article"
            or is_standalone
            and not css_class
            and not is_content_section
        )
        weight = _element_weight(
            tag, _role_words(element), parent.weight, index in wrappers
        )
        key = (parent, tag, weight, is_layout and (index if is_column else css_class))
        if key not in paths_by_key:
            path = paths_by_key[key] = _Path(tag, weight, parent)
            path.frame = path if is_layout else parent.frame
            path.story = path if weight > parent.weight else parent.story
        paths.append(paths_by_key[key])
    return paths


def _role_words(element: Element) -> frozenset[str]:
    """Return tokens indicating an element's role. Heading ids just repeat the text, so skip them."""
    if not element.attributes:
        return frozenset()
    keys = (
        ("class",)
        if element.tag in HEADING_TAGS
        else ("class", "id", "role", "itemprop")
    )
    return _tokenize_names(" ".join(element.attributes.get(key, "") for key in keys))


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD.findall(_IGNORED_NAME.sub("", names))))


def _is_advert(attributes: dict[str, str]) -> bool:
    return not _ADVERT_WORDS.isdisjoint(_tokenize_names(attributes.get("class", "")))


def _element_weight(
    tag: str, tokens: frozenset[str], parent_weight: float, is_wrapper: bool
) -> float:
    is_content = tag == "main" or not tokens.isdisjoint(_CONTENT_WORDS)
    is_page_header = (
        (tag == "header" or "header" in tokens)
        and parent_weight == 1
        and not is_content
    )
    is_boilerplate = (
        tag == "form" or is_page_header or not tokens.isdisjoint(_BOILERPLATE_WORDS)
    )
    # Per the HTML standard, a nested article represents a comment on the outer article.
    is_comment = tag == "article" and parent_weight == _ARTICLE_WEIGHT
    if not parent_weight or tag in _BOILERPLATE_TAGS:
        return 0
    if (is_boilerplate or is_comment) and not is_wrapper:
        return 0
    return max(
        parent_weight,
        _ARTICLE_WEIGHT * (tag == "article"),
        _CONTENT_WEIGHT * is_content,
    )


def _find_wrappers(page: Page) -> set[int]:
    """Find article wrappers, which are not boilerplate even with names like ``sidebar-left``.

    A wrapper contains the page's ``main`` element, or its headline and most of its text.
    """
    lengths = _subtree_totals(page, lambda block: len(block.text) - block.linked)
    main_wrappers, headline_ancestors = set(), set()
    for index in range(len(page.elements) - 1, 0, -1):
        tag, attributes, parent, _ = page.elements[index]
        if (
            tag in ("main", "body")
            or attributes.get("role") == "main"
            or index in main_wrappers
        ):
            main_wrappers.update((index, parent))
        if tag == "h1" or index in headline_ancestors:
            headline_ancestors.add(parent)
    candidates = (i for i in headline_ancestors if 2 * lengths[i] > lengths[0])
    return main_wrappers.union(
        i for i in candidates if page.elements[i].tag != "header"
    )


def _find_main_article_wrappers(page: Page) -> set[int]:
    """Find the content container with a heading and most of the page's text, plus its ancestors.

    If the page has no other content, names like ``widget`` on these elements only describe layout.
    """
    lengths = _subtree_totals(page, lambda block: len(block.text) - block.linked)
    headings = _subtree_totals(
        page, lambda block: page.elements[block.element].tag in HEADING_TAGS
    )
    candidates = (i for i, length in enumerate(lengths) if 2 * length > lengths[0])
    visited, depth = [], 0
    for index in candidates:
        tag = page.elements[index].tag
        tokens = _role_words(page.elements[index])
        if (
            tag not in ("article", "body")
            and tokens & _COMMENT_WORDS
            or "comment" in tokens
        ):
            break
        visited.append(index)
        is_content = (
            tag == "article"
            or tokens & _CONTENT_WORDS
            and not tokens & _BOILERPLATE_WORDS
        )
        if is_content and headings[index]:
            depth = len(visited)
    return set(visited[:depth])


def _subtree_totals(page: Page, metric: Callable[[Block], int]) -> list[int]:
    """Sum ``metric`` over the text nodes in each element's subtree."""
    totals = [0] * len(page.elements)
    for block in page.blocks:
        totals[block.element] += metric(block)
    for index in range(len(page.elements) - 1, 0, -1):
        totals[page.elements[index].parent] += totals[index]
    return totals


def _is_content_candidate(block: Block, path: _Path) -> bool:
    """Reject boilerplate and link lists, but allow linked headlines and links among paragraphs."""
    if path.tag == "p":
        return path.weight > 0 and 2 * path.linked <= path.length
    return path.weight > 0 and (path.tag == "h1" or 2 * block.linked <= len(block.text))


def _smoothed_scores(paths: list[_Path]) -> list[float]:
    """Return a smoothed score for each text node, given the nodes' paths in document order.

    Each node starts with its frame's score. A heading inherits the score of the text it introduces
    if that is higher, and prose between two nodes gets at least the lower of their scores.
    """
    score_by_frame = _frame_scores(paths)
    scores = [score_by_frame[path.frame] for path in paths]
    for i in reversed(range(len(paths))):
        if paths[i].tag in HEADING_TAGS:
            for j in range(i + 1, min(i + 1 + _MAX_FRAME_DISTANCE, len(paths))):
                if paths[j].tag in HEADING_TAGS and paths[j].tag <= paths[i].tag:
                    break
                if _is_heading_for(paths[i], paths[j]):
                    scores[i] = max(scores[i], scores[j])

    prefix_max = accumulate(scores, max)
    suffix_max = reversed(list(accumulate(reversed(scores), max)))
    return [
        min(left, right) if path.tag in _PROSE_TAGS else score
        for path, score, left, right in zip(paths, scores, prefix_max, suffix_max)
    ]


def _frame_scores(paths: list[_Path]) -> Counter[_Path]:
    """Sum path scores per frame, then propagate them up and down the tree within each article."""
    # A headline boosts its own frame, and nested frames too if its body text starts there.
    # Outside content containers, a fully linked headline is treated as the site name.
    lead_frames, wrapper_frames = set(), set()
    for headline, next_path in pairwise(paths):
        if headline.tag == "h1" and (
            headline.weight > 1 or headline.linked < headline.length
        ):
            (lead_frames if next_path.frame is headline.frame else wrapper_frames).add(
                headline.frame
            )
    scores = Counter()
    for path in dict.fromkeys(paths):
        has_headline = path.frame in lead_frames or not wrapper_frames.isdisjoint(
            path.outer_frames()
        )
        scores[path.frame] += path.fused_ratio() * (
            _HEADLINE_WEIGHT if has_headline else 1
        )
    for frame, score in list(scores.items()):
        for outer in frame.outer_frames():
            if outer.weight == _ARTICLE_WEIGHT:
                scores[outer] = max(scores[outer], score)
    return scores | _continuation_scores(paths, scores, lead_frames, wrapper_frames)


def _continuation_scores(
    paths: list[_Path],
    base_scores: Counter[_Path],
    lead_frames: set[_Path],
    wrapper_frames: set[_Path],
) -> Counter[_Path]:
    """Score frames as continuations of a headline's story, capped at the story's top score.

    Sections get the top score regardless of length. So do frames that start with prose, in an
    article or under a headline in a content container. Other frames get the same headline weight
    as the lead (the text in the headline's own frame), so their scores are comparable.
    """
    headline_frames = lead_frames | wrapper_frames
    stories = {frame.story or frame for frame in headline_frames}
    # Cache each path's story, whether it is under a headline frame and whether it is in a section.
    contexts = {None: (None, False, False)}
    first_paths, raw_scores = {}, Counter()
    for path in dict.fromkeys(paths):
        first_paths.setdefault(path.frame, path)
        raw_scores[path.frame] += path.fused_ratio()
        unresolved, ancestor = [], path.frame
        while ancestor not in contexts:
            unresolved.append(ancestor)
            ancestor = ancestor.parent
        story, under_headline, in_section = contexts[ancestor]
        for ancestor in reversed(unresolved):
            in_section |= ancestor.tag == "section"
            if ancestor in stories or ancestor.tag == "article":
                story = ancestor if ancestor in stories else None
                under_headline = False
                in_section = False
            under_headline |= ancestor in headline_frames
            contexts[ancestor] = story, under_headline, in_section

    top_scores = Counter()
    lead_scores = Counter()
    scores = Counter()
    for frame in first_paths:
        if story := contexts[frame][0]:
            top_scores[story] = max(
                top_scores[story], base_scores[frame] * (frame.weight == story.weight)
            )
            lead_scores[story] = max(
                lead_scores[story], base_scores[frame] * (frame in lead_frames)
            )
    for frame, first_path in first_paths.items():
        story, under_headline, in_section = contexts[frame]
        if story:
            in_body = (
                in_section
                or story.tag == "article"
                or under_headline
                and story.weight > 1
            )
            if frame.tag == "section" or in_body and first_path.tag in _PROSE_TAGS:
                scores[frame] = top_scores[story]
            else:
                scores[frame] = min(
                    raw_scores[frame] * _HEADLINE_WEIGHT, lead_scores[story]
                )
    return scores


def _is_heading_for(heading: _Path, text: _Path) -> bool:
    """Return whether the heading's frame closely encloses the text, or both are marked content."""
    return heading.frame in text.outer_frames() or min(heading.weight, text.weight) > 1
