"""Extract the visible text, title, links and meta tags from HTML in a single pass that tolerates malformed markup."""

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that begin a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul".split()
)
# Maps elements that reference another resource to the attribute that holds the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unclosed markup extends to the end of the page, as in a browser. This keeps parsing time linear.
_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template|noscript)(?![^\s/>])({_INSIDE_TAG})>?(.*?)(?:</\1(?![^\s/>])[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_INSIDE_TAG})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)


@dataclass
class Page:
    """A parsed HTML page. ``text`` has one line per block element, with whitespace collapsed."""

    text: str = ""
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)
    metas: list[dict[str, str]] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse a page, decoding character references and excluding scripts, styles and comments from its text."""
    page, lines, pos = Page(), [[]], 0
    for match in _MARKUP.finditer(html):
        lines[-1].append(html[pos : match.start()])
        pos = match.end()
        hidden_tag, hidden_attributes, content, tag, attributes = match.groups("")
        tag = (tag or hidden_tag).lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes or hidden_attributes).get(
                _LINK_ATTRIBUTES[tag]
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "title" and page.title is None:
            page.title = _normalize_text(content)
    lines[-1].append(html[pos:])
    page.text = "\n".join(
        filter(None, (_normalize_text("".join(line)) for line in lines))
    )
    return page


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): _safe_unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source)
    }


def _normalize_text(text: str) -> str:
    return " ".join(_safe_unescape(text).split())


def _safe_unescape(text: str) -> str:
    """Decode character references, or return the text unchanged if a numeric one is too long for Python to convert."""
    try:
        return unescape(text)
    except ValueError:
        return text
