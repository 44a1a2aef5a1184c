"""Tokenize HTML into tags and text in a single pass.

The standard library's parser takes quadratic time on unterminated tags and raises on some character references,
so one malformed page could stall or fail a whole job. Here, markup always matches once it has been opened: as in a
browser, unterminated markup extends to the end of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, TEXT = range(3)

_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")
# Elements whose content is raw text, even if it looks like markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I)
    for tag in ("script", "style", "textarea", "title")
}
# Eight significant digits already exceed the Unicode range, so truncating a reference doesn't change how it decodes.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield (token type, lowercase tag name or decoded text, start tag attributes) in document order."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield TEXT, _decode_entities(html[position : match.start()]), {}
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            yield END, tag, {}
        elif tag:
            raw_attributes = match["attributes"]
            yield START, tag, {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            if _SELF_CLOSING.search(raw_attributes[-2:]):
                yield END, tag, {}
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
                yield TEXT, html[match.end() : position], {}
    yield TEXT, _decode_entities(html[position:]), {}


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
