"""Tokenize HTML into the tags and text runs scored during main text extraction."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML tags grouped by role. Boilerplate is never part of an article, wherever it appears.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template "
    "video".split()
)
PROSE_TAGS = frozenset("blockquote figcaption p pre".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEM_TAGS = frozenset("caption dd dt li td th".split())
LIST_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup hr "
    "html main menu nav section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | HEADING_TAGS | ITEM_TAGS | LIST_TAGS | CONTAINER_TAGS
METADATA_TAGS = frozenset("base head link meta".split())
VOID_TAGS = frozenset("area br col embed hr img input param source track wbr".split())

# Class, id or role keywords that indicate boilerplate, unless preceded by "has", "no" or "with".
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has.)(?<!no.)(?<!with.)"
    r"(ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice"
    r"|pagination|popup|promo|related|replies|reply|share|sidebar|social|sponsor[a-z]*|subscribe"
    r"|toolbar|topbar|widget)(?![a-z])"
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)

# Matches comments, non-rendered elements, tags and declarations, any of which may be truncated.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(iframe|noscript|script|style|textarea|title)(?![^\s/>])
        (?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


class Token(NamedTuple):
    """A tag (``text`` is None) or text run. ``marker`` names the enclosing article or main tag."""

    kind: str
    marker: str | None
    block: int
    text: str | None


class _Element(NamedTuple):
    name: str
    is_furniture: bool
    marker: str | None
    words: str
    may_wrap: bool = True


class _OpenElements:
    """Stack of open elements. Closing an element also closes its unclosed descendants."""

    def __init__(self) -> None:
        self.stack = [_Element("", False, None, "bare word")]
        self.names = Counter()

    def open(self, element: _Element) -> None:
        self.stack.append(element)
        self.names[element.name] += 1

    def close(self, name: str) -> _Element:
        while self.names[name]:
            element = self.stack.pop()
            self.names[element.name] -= 1
            if element.name == name:
                return element
        return self.stack[-1]

    def unwrap(self) -> None:
        self.stack = [element._replace(is_furniture=False) for element in self.stack]


def tokenize(html: str) -> list[Token]:
    """Return tokens in document order, collapsing each boilerplate element into one tag token.

    Some layouts wrap the whole page in a form, or in an element with a boilerplate-like name such
    as ``content-sidebar-wrap``. If no prose is found, the page is parsed again with the ancestors
    of the first ``<h1>`` in an ``<article>`` treated as layout wrappers instead of boilerplate.
    """
    parts = _MARKUP_PATTERN.split(html) + [None] * _MARKUP_PATTERN.groups
    tokens = _parse_tokens(parts, seeks_wrappers=False)
    if any(token.kind == "prose word" and not token.text.isspace() for token in tokens):
        return tokens
    return _parse_tokens(parts, seeks_wrappers=True)


def _parse_tokens(parts: list[str | None], seeks_wrappers: bool) -> list[Token]:
    tokens, elements, block = [], _OpenElements(), 0
    for text, _, closing_slash, name, attributes in zip(
        *[iter(parts)] * (_MARKUP_PATTERN.groups + 1)
    ):
        parent = elements.stack[-1]
        if text and not parent.is_furniture:
            tokens.append(
                Token(parent.words, parent.marker, block, _decode_entities(text))
            )
        if not name or (name := name.lower()) in METADATA_TAGS:
            continue

        if closing_slash:
            element = elements.close(name)
            parent = elements.stack[-1]
        else:
            if name in BLOCK_TAGS:
                elements.close("p")
            if name in ITEM_TAGS and elements.stack[-1].name in ITEM_TAGS:
                elements.close(elements.stack[-1].name)
            if (
                seeks_wrappers
                and name == "h1"
                and parent.marker == "article"
                and parent.may_wrap
            ):
                elements.unwrap()
                seeks_wrappers = False
            parent = elements.stack[-1]
            element = _build_element(name, attributes, parent)
            if name not in VOID_TAGS and not (
                name == "svg" and attributes.endswith("/")
            ):
                elements.open(element)

        block += name in BLOCK_TAGS
        if not element.is_furniture:
            tokens.append(Token(_tag_kind(name, parent), parent.marker, block, None))
            if name == "br":
                tokens.append(Token(parent.words, parent.marker, block, " "))
        elif not (closing_slash or parent.is_furniture):
            tokens.append(Token("furniture tag", parent.marker, block, None))
    return tokens


def extract_text_blocks(tokens: list[Token]) -> dict[int, str]:
    """Map the index of each non-empty block to its text, with whitespace collapsed."""
    runs_by_block: dict[int, list[str]] = {}
    for token in tokens:
        if token.text:
            runs_by_block.setdefault(token.block, []).append(token.text)
    texts = {
        block: " ".join("".join(runs).split()) for block, runs in runs_by_block.items()
    }
    return {block: text for block, text in texts.items() if text}


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits, and none is a valid code point anyway.
    return (
        unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def _build_element(name: str, attributes: str, parent: _Element) -> _Element:
    if name in ("html", "body", "main"):
        return _Element(name, False, "main" if name == "main" else None, parent.words)
    boilerplate_hints = {name} & BOILERPLATE_TAGS
    if attributes:
        attribute_values = _CAMEL_CASE_BOUNDARY_PATTERN.sub(
            "-", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
        )
        boilerplate_hints.update(
            _BOILERPLATE_NAME_PATTERN.findall(attribute_values.lower())
        )
    if parent.marker:
        # A header inside an article contains its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    is_hidden = (
        "hidden" in attributes or "none" in attributes
    ) and _HIDDEN_PATTERN.search(attributes)
    is_boilerplate = bool(parent.is_furniture or boilerplate_hints or is_hidden)
    category = _classify_element(name, parent)
    word_kind = (
        parent.words
        if category is None or parent.words == "link word"
        else f"{category} word"
    )
    marker = "article" if name == "article" else parent.marker
    may_wrap = (
        parent.may_wrap
        and not is_hidden
        and (name == "form" or name not in boilerplate_hints)
    )
    return _Element(name, is_boilerplate, marker, word_kind, may_wrap)


def _classify_element(name: str, parent: _Element) -> str | None:
    if name in PROSE_TAGS:
        return "prose"
    if name in HEADING_TAGS:
        return "heading"
    if name in ITEM_TAGS or name in LIST_TAGS:
        return "item"
    # Links inside prose or headings count as part of the surrounding text.
    return (
        "link"
        if name == "a" and parent.words not in ("prose word", "heading word")
        else None
    )


def _tag_kind(name: str, parent: _Element) -> str:
    return f"{_classify_element(name, parent) or ('container' if name in CONTAINER_TAGS else 'inline')} tag"
