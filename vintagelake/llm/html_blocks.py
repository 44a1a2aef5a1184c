"""Split an HTML page into a flat list of text blocks delimited by block-level tags."""

import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

from vintagelake.llm.html_tokens import END, START, tokenize_html

BLOCK_TYPE = "struct<text: string, words: int, link_words: int, region: string>"

# HTML tags grouped by their role in a page.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_NON_ARTICLE_TAGS = _BOILERPLATE_TAGS - {"form"} | {"header"}
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in class names, IDs and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert[a-z]*|banner|breadcrumbs?|byline|comments?|complementary"
    r"|consent|contentinfo|cookies?|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination"
    r"|popup|promo|related|replies|share|sidebar|social|sponsor[a-z]*|subscribe|widget)(?![a-z])"
)
# A CMS may add an article's categories and tags as classes, and those can contain arbitrary words.
_TAXONOMY_CLASS = re.compile(r"(?<!\S)(?:category|tag|topic)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Headings that start a comment section. Inside an article region, a bare "Comments" is an ordinary section title.
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
_COMMENTS_HEADING = re.compile(
    r"(?:(?P<alone>comments)|[0-9]+ (?:comments?|responses?|repl(?:y|ies))|comments \([0-9]+\)"
    r"|(?:reader|user)s?'? comments|(?:add|leave) a (?:comment|reply)):?",
    re.IGNORECASE,
)
# With fewer words, a container with a headline is treated as a sign-in form or notice, even if it is the whole page.
_MIN_WRAPPER_WORDS = 30


class _Block(NamedTuple):
    text: str
    words: int
    link_words: int
    region: str


class _Element(NamedTuple):
    tag: str
    region: str
    unread: bool
    linked: bool
    may_hold_article: bool


class _BoilerplateCandidate(NamedTuple):
    """An open form or element with a boilerplate name: its token index (``number``) and the counts at its start tag."""

    number: int
    depth: int
    words: int
    headlines: int


def text_blocks(html: str) -> list[tuple[str, int, int, str]]:
    """Return the page's visible blocks in document order as (text, word count, link word count, region).

    The region comes from the markup: ``article``, ``furniture`` (boilerplate) or ``unmarked``. Some sites wrap whole
    pages in forms or classes such as ``sidebar-right``. If no article is found, a container with a headline and most
    of the page's non-link words is treated as such a wrapper, and the page is reparsed without marking it boilerplate.
    """
    parser = _BlockParser(html)
    if all(block.region != "article" for block in parser.blocks) and (
        wrapper_indices := parser.frames()
    ):
        return _BlockParser(html, wrapper_indices).blocks
    return parser.blocks


class _BlockParser:
    def __init__(self, html: str, wrapper_indices: Container[int] = ()) -> None:
        self.blocks: list[_Block] = []
        self._open = [_Element("", "unmarked", False, False, True)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._regions: Counter[str] = Counter()
        self._link_words = self._plain_words = self._headlines = 0
        self._boxes: list[_BoilerplateCandidate] = []
        self._headed_boxes: dict[int, int] = {}
        for token_index, (token_type, content, attributes) in enumerate(
            tokenize_html(html)
        ):
            if token_type == START:
                self._start(
                    token_index, content, attributes, token_index in wrapper_indices
                )
            elif token_type == END:
                self._end(content)
            else:
                self._text(content)
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def frames(self) -> set[int]:
        min_words = max(self._plain_words // 2 + 1, _MIN_WRAPPER_WORDS)
        return {
            token_index
            for token_index, n_words in self._headed_boxes.items()
            if n_words >= min_words
        }

    def _start(
        self, token_index: int, tag: str, attributes: dict[str, str], is_wrapper: bool
    ) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        has_boilerplate_name = _has_boilerplate_name(tag, attributes)
        if has_boilerplate_name or tag == "form":
            self._boxes.append(
                _BoilerplateCandidate(
                    token_index, len(self._open), self._plain_words, self._headlines
                )
            )
        if is_wrapper and tag == "form":
            self._open.append(parent._replace(tag=tag))
        else:
            self._open.append(
                _make_child_element(
                    parent, tag, attributes, has_boilerplate_name and not is_wrapper
                )
            )
        self._depths[tag] += 1
        self._headlines += tag == "h1"

    def _end(self, tag: str) -> None:
        block = self._end_block() if tag in _BLOCK_TAGS else None
        self._close(tag)
        if block and tag in _SUBHEADINGS and _starts_comment_section(block):
            self.blocks[-1] = block._replace(region="furniture")
            self._open[-1] = self._open[-1]._replace(
                region="furniture", may_hold_article=False
            )

    def _text(self, text: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._pieces.append(text)
            self._regions[element.region] += len(text.strip())
            if element.linked:
                self._link_words += len(text.split())

    def _end_block(self) -> _Block | None:
        block = None
        if words := "".join(self._pieces).split():
            region = max(self._regions, key=self._regions.get)
            block = _Block(
                " ".join(words), len(words), min(self._link_words, len(words)), region
            )
            self.blocks.append(block)
            self._plain_words += block.words - block.link_words
        self._pieces.clear()
        self._regions.clear()
        self._link_words = 0
        return block

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._pop()

    def _pop(self) -> None:
        self._depths[self._open.pop().tag] -= 1
        if self._boxes and self._boxes[-1].depth == len(self._open):
            candidate = self._boxes.pop()
            if self._headlines > candidate.headlines:
                self._headed_boxes[candidate.number] = (
                    self._plain_words - candidate.words
                )


def _starts_comment_section(heading: _Block) -> bool:
    """Check whether ``heading`` starts a comment section. Links to comments don't count, as they may precede the article."""
    match = _COMMENTS_HEADING.fullmatch(heading.text)
    return (
        bool(match)
        and not heading.link_words
        and not (match["alone"] and heading.region == "article")
    )


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body"):
        return False
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).lower()
    return bool(
        _BOILERPLATE_NAME.search(
            _TAXONOMY_CLASS.sub("", names) if tag == "article" else names
        )
    )


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], has_boilerplate_name: bool
) -> _Element:
    region = parent.region
    if tag == "main" or attributes.get("role") == "main":
        region = "article"
    elif (
        has_boilerplate_name
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and region != "article")
    ):
        region = "furniture"
    elif tag == "article" and parent.may_hold_article:
        region = "article"
    # Some sites wrap the whole page in a form, so a form alone does not rule out an article inside it.
    may_hold_article = parent.may_hold_article and not (
        has_boilerplate_name or tag in _NON_ARTICLE_TAGS
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    in_link = parent.linked or (tag == "a" and "href" in attributes)
    return _Element(
        tag,
        region,
        parent.unread or is_hidden or tag in _IGNORED_TAGS,
        in_link,
        may_hold_article,
    )
