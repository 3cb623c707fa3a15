"""Parse possibly malformed HTML into containers and their text blocks in linear time."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Tags grouped by role.
CONTAINER_TAGS = frozenset("article center div main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
FORMATTING_TAGS = frozenset(
    "b big code em font i mark s small strong sub sup tt u".split()
)

# Maps a start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Text suppression levels. STORY_HEADER (an article's header) keeps the headline. FRAME (a form, navigation or
# layout element, which may wrap the whole page) keeps a nested article. CLUTTER suppresses everything.
SHOWN, STORY_HEADER, HEADER, FRAME, CLUTTER = range(5)

# Tags, and keywords in classes, ids and roles, that mark boilerplate.
BOILERPLATE_TAGS = {
    "header": HEADER,
    **dict.fromkeys("form menu nav".split(), FRAME),
    **dict.fromkeys(
        "aside audio button canvas dialog footer label noscript object select svg template video".split(),
        CLUTTER,
    ),
}
BOILERPLATE_KEYWORDS = {
    **dict.fromkeys("header masthead".split(), HEADER),
    **dict.fromkeys("menu menubar nav navbar navigation sidebar topbar".split(), FRAME),
    **dict.fromkeys(
        "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
        "consent contentinfo cookie cookies copyright dialog footer gdpr modal newsletter notice pagination popup "
        "promo recommended related replies reply search share sharing signup social sponsor sponsored subscribe "
        "widget".split(),
        CLUTTER,
    ),
}
ARTICLE_NAMES = frozenset(
    "article content entry entry-content main main-content post post-content story".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())

# Subheadings that mark the rest of an element as reader comments. A plain "Comments" could be the article's subject.
COMMENTS_HEADING = re.compile(
    r"\d+ (?:comments?|replies|responses)|comments \(\d+\)|reader comments|leave a (?:comment|reply)",
    re.IGNORECASE,
)

MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|iframe|noframes)(?=[\s/>])(?![^>]*/>).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes like has-sidebar, tag-cookies and comments-open describe an element's state or metadata, not its role.
MODIFIER_CLASS = re.compile(
    "(?:has|no|with|is|tag|category)[-_]|.*[-_](?:open|closed|enabled|disabled)$"
)
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed every code point.
LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Maximum number of segments in a path, counting up from the container itself.
MAX_PATH_DEPTH = 8

# Minimum number of consecutive links, with no words between them, to count as a menu.
MIN_MENU_LINKS = 3

# Minimum paragraph characters under a headline to distinguish an article from a byline, tagline or form hints.
MIN_ARTICLE_CHARS = 200

# Each wrapper around an article requires reparsing the page; frames nested deeper stay suppressed.
MAX_WRAPPERS = 4


@dataclass(slots=True)
class Container:
    """A candidate article element, spanning blocks from ``first_block`` to ``end_block`` (exclusive)."""

    steps: tuple[str, ...]
    first_block: int = 0
    end_block: int = 0
    is_article: bool = False
    # Whether this container or an ancestor has an article-like tag, class, id or role.
    is_in_story: bool = False
    has_headline: bool = False
    # Non-link characters minus link characters in the container's direct blocks.
    weight: int = 0
    children: list["Container"] = field(default_factory=list)

    @property
    def path(self) -> str:
        return " > ".join(self.steps)


class OpenElement(NamedTuple):
    tag: str
    block_tag: str
    container: Container
    hiding: int
    in_link: bool
    # 1-based index, in document order, of the outermost enclosing frame; 0 outside all frames.
    frame: int = 0


def _decode_entities(text: str) -> str:
    return unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _classify_element(tag: str, attribute_text: str) -> tuple[str, int, bool]:
    """Return an element's path segment, its suppression level, and whether it has an article-like name.

    A segment is the tag with its id and sorted classes. Digits are removed because they vary between pages.
    """
    if not attribute_text:
        return tag, BOILERPLATE_TAGS.get(tag, SHOWN), tag in ARTICLE_NAMES
    attributes = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE.findall(attribute_text)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".split()
    names = [name for name in names if not MODIFIER_CLASS.match(name)]
    suppression = BOILERPLATE_TAGS.get(tag, SHOWN)
    # A heading's id is usually derived from its text, so it is not a reliable boilerplate signal.
    if tag not in ("main", "h1") and tag not in SUBHEADING_TAGS:
        words = [word.lower() for word in NAME_WORD.findall(" ".join(names))]
        suppression = max(
            [suppression, *(BOILERPLATE_KEYWORDS.get(word, SHOWN) for word in words)]
        )
        if suppression == HEADER and not ARTICLE_KEYWORDS.isdisjoint(words):
            suppression = STORY_HEADER
    is_invisible = INVISIBLE_STYLE.search(attributes.get("style", ""))
    if (
        is_invisible
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        suppression = CLUTTER
    segment = ".".join([tag, *sorted({re.sub("[0-9]+", "", name) for name in names})])
    return segment, suppression, not ARTICLE_NAMES.isdisjoint([tag, *names])


class Outline:
    """A parsed page: its non-boilerplate ``blocks`` in document order and its ``containers``, outermost first.

    Frames whose indices are in ``wrappers`` do not suppress their text.
    """

    def __init__(self, html: str, wrappers: Collection[int] = ()):
        self.blocks: list[str] = []
        self.containers = [Container(("body",))]
        self._open = [OpenElement("body", "body", self.containers[0], SHOWN, False)]
        self._n_open = Counter()
        self._pieces = []
        self._unlinked = []
        self._n_links = 0
        # Link count for each link-only block; 0 for all other blocks.
        self._bare_links: list[int] = []
        self._wrappers, self._n_frames = wrappers, 0
        # Character counts outside links and clutter, keyed by (frame, block tag). Retained text uses frame 0.
        self._n_chars = Counter()
        self._n_before_headline = 0

        parts = iter(MARKUP.split(html))
        self._add_text(next(parts))
        for _, is_end_tag, tag, attribute_text, text in zip(*[parts] * 5):
            if tag and (tag := tag.lower()) not in IGNORED_TAGS:
                if tag == "br":
                    self._end_block()
                elif is_end_tag:
                    self._end(tag)
                elif (
                    tag not in FORMATTING_TAGS
                    or _classify_element(tag, attribute_text)[1] == CLUTTER
                ):
                    self._start(tag, attribute_text)
            if text:
                self._add_text(text)
        self._end_block()
        for element in self._open:
            element.container.end_block = len(self.blocks)

    def text_of(self, container: Container) -> str:
        """Return the container's blocks, one per line, excluding runs of links that look like unmarked menus."""
        block_slice = slice(container.first_block, container.end_block)
        runs = (
            list(run)
            for _, run in groupby(
                zip(self.blocks[block_slice], self._bare_links[block_slice]),
                lambda pair: pair[1] > 0,
            )
        )
        return "\n".join(
            text
            for run in runs
            if sum(n_links for _, n_links in run) < MIN_MENU_LINKS
            for text, _ in run
        )

    def hidden_wrapper(self) -> int | None:
        """Return the index of a suppressed frame with a headline and paragraphs, if the retained text has neither."""
        if self._n_chars[0, "h1"] or self._n_chars[0, "p"]:
            return None
        headline_frames = (
            frame for frame, block_tag in self._n_chars if block_tag == "h1"
        )
        return next(
            (
                frame
                for frame in headline_frames
                if self._n_chars[frame, "p"] >= MIN_ARTICLE_CHARS
            ),
            None,
        )

    def _has_story(self) -> bool:
        return self._n_chars[0, "p"] - self._n_before_headline >= MIN_ARTICLE_CHARS

    def _add_text(self, text: str) -> None:
        current = self._open[-1]
        if current.hiding in (SHOWN, FRAME) and (
            current.block_tag == "h1" or not current.in_link
        ):
            self._n_chars[
                current.frame if current.hiding == FRAME else 0, current.block_tag
            ] += len(text.strip())
        if current.hiding == SHOWN:
            self._pieces.append(_decode_entities(text))
            if not current.in_link:
                self._unlinked.append(self._pieces[-1])

    def _end_block(self) -> None:
        current = self._open[-1]
        text = " ".join("".join(self._pieces).split())
        if (
            current.tag in SUBHEADING_TAGS
            and COMMENTS_HEADING.fullmatch(text)
            and self._has_story()
        ):
            self._open[-2] = self._open[-2]._replace(hiding=CLUTTER)
        elif text:
            has_links = len(self._unlinked) < len(self._pieces)
            non_link_text = (
                " ".join("".join(self._unlinked).split()) if has_links else text
            )
            is_link_only = (
                has_links
                and current.block_tag != "h1"
                and not any(map(str.isalnum, non_link_text))
            )
            self.blocks.append(text)
            self._bare_links.append(self._n_links if is_link_only else 0)
            current.container.weight += 2 * len(non_link_text) - len(text)
            if current.block_tag == "h1":
                current.container.has_headline, self._n_before_headline = (
                    True,
                    self._n_chars[0, "p"],
                )
        self._pieces, self._unlinked, self._n_links = [], [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._end(open_tag)
        if tag == "hr" or not is_block and tag != "a" and attribute_text.endswith("/"):
            return
        _, block_tag, container, suppression, in_link, frame = self._open[-1]
        segment, own_suppression, has_article_name = _classify_element(
            tag, attribute_text
        )
        if own_suppression == HEADER and container.is_in_story:
            own_suppression = STORY_HEADER
        elif own_suppression == FRAME:
            self._n_frames += 1
            if self._n_frames in self._wrappers:
                own_suppression = SHOWN
            else:
                frame = frame or self._n_frames
        in_article = self._n_open["article"] > 0
        is_article_in_frame = (
            suppression <= FRAME
            and has_article_name
            and tag in CONTAINER_TAGS
            and not in_article
        )
        if is_article_in_frame or suppression == STORY_HEADER and tag == "h1":
            suppression = SHOWN
        suppression = max(suppression, own_suppression)
        if tag in CONTAINER_TAGS and suppression == SHOWN:
            segments = (*container.steps[1 - MAX_PATH_DEPTH :], segment)
            is_in_story = has_article_name or container.is_in_story
            child = Container(
                segments,
                len(self.blocks),
                is_article=tag == "article",
                is_in_story=is_in_story,
            )
            container.children.append(child)
            self.containers.append(container := child)
        self._n_links += tag == "a" and suppression == SHOWN
        block_tag = tag if is_block else block_tag
        self._open.append(
            OpenElement(
                tag, block_tag, container, suppression, in_link or tag == "a", frame
            )
        )
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close an element and any unclosed descendants. Unmatched end tags are ignored."""
        while self._n_open[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self._end_block()
            closed = self._open.pop()
            closed.container.end_block = len(self.blocks)
            self._n_open[closed.tag] -= 1
            if closed.tag == tag:
                return


def parse_outline(html: str) -> Outline:
    """Parse a page's outline, reparsing if a form or a sidebar-named layout element wraps the whole article."""
    outline, wrappers = Outline(html), set()
    while len(wrappers) < MAX_WRAPPERS and (wrapper := outline.hidden_wrapper()):
        wrappers.add(wrapper)
        outline = Outline(html, wrappers)
    return outline
