"""Parse an HTML page into one line of text per block, with flags derived from the markup.

Tags such as ``<nav>`` always indicate boilerplate. Class names and forms only label an element as likely boilerplate,
and sites also use them on page-wide wrappers. Labels enclosing the main content are therefore discarded after parsing.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Bit flags describing a line's markup. The last two are internal to this module.
(
    IN_ARTICLE,
    IN_MAIN,
    IN_HEADER,
    FURNITURE,
    LINKS,
    PLAIN_PROSE,
    HEADLINE,
    _HIDDEN,
    _CODE,
) = (2**bit for bit in range(9))

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = "address article body center details div dl fieldset figure form header hgroup hr legend main ol section"
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(f"{_CONTAINER_TAGS} summary table tbody tfoot thead tr ul".split())
)
# Each start tag implicitly closes open elements of the listed types, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words in a class name or ID that indicate boilerplate regardless of the other words in the name.
_STRONG_BOILERPLATE_WORDS = set(
    """advert adverts advertisement breadcrumb breadcrumbs footer masthead nav navbar pagination paywall popup sidebar
    signup toolbar topbar""".split()
)
# Words that could also be an article's topic. They indicate boilerplate only if all other words are qualifiers.
_WEAK_BOILERPLATE_WORDS = set(
    """ad ads banner comment comments consent cookie cookies copyright gdpr login menu modal navigation newsletter
    notice promo related replies reply share sharing social sponsor sponsored subscribe""".split()
)
_QUALIFIERS = set(
    """area article articles bar block body bottom box button buttons container form header icons inline inner item
    left link links list main media mobile page panel post posts primary reader right section site slot stories text
    thread top unit user widget wrap wrapper""".split()
)
# Names that start with one of these, such as "has-sidebar", describe content rather than boilerplate.
_MODIFIER_WORDS = set("category content has layout no tag with without".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SITE_HEADER = re.compile(
    "((site|page|top|main|global)[-_]?)?header|masthead", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def text_lines(html: str) -> tuple[list[str], bytes]:
    """Return each block's visible text and flags, with character references decoded and whitespace collapsed."""
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections. Rewrite them as "<?...>", which it skips, as browsers do.
    parser.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html.replace("<![", "<?[")))
    parser.close()
    parser.end_line()
    content_labels = parser.labels_around_story()
    flags = bytes(
        line.marks | FURNITURE * (line.label not in content_labels)
        for line in parser.lines
    )
    return [line.text for line in parser.lines], flags


class _Line(NamedTuple):
    text: str
    marks: int
    label: int


class _Element(NamedTuple):
    """An open element, with the flags for text directly inside it and the ID of that text's innermost label."""

    tag: str
    marks: int
    label: int


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self._pieces, self._link_characters = [], 0
        # Label 0 means unlabeled. _outer_labels maps every other label ID to its parent's ID.
        self._outer_labels, self._form_labels = [0], set()
        self._open = [_Element("", 0, 0)]
        self._open_blocks = self._open.copy()
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            while self._open_blocks[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open_blocks[-1].tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        attributes, (_, parent_flags, label) = dict(attrs), self._open[-1]
        # Ignore heading IDs, since they are generated from the heading text.
        names = f"{attributes.get('class') or ''} {tag not in _HEADING_TAGS and attributes.get('id') or ''}".split()
        flags = _compute_flags(tag, attributes, names, parent_flags)
        if tag in ("html", "body") or flags & ~parent_flags & IN_MAIN:
            label = 0
        elif (
            tag == "form" or not flags & _CODE and any(map(_is_boilerplate_name, names))
        ):
            self._outer_labels.append(label)
            label = len(self._outer_labels) - 1
            self._form_labels |= (
                {label} if tag == "form" and not self._outer_labels[label] else set()
            )
        self._open.append(_Element(tag, flags, label))
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
                self._open_blocks.pop()
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        (_, flags, label), block = self._open[-1], self._open_blocks[-1]
        is_inline_boilerplate = label != block.label or flags & ~block.marks & FURNITURE
        if not flags & _HIDDEN and not is_inline_boilerplate:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if flags & LINKS else 0

    def end_line(self) -> None:
        """Flush the current block's buffered text, if any, as a line."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            _, flags, label = self._open_blocks[-1]
            link_flag = LINKS if 2 * self._link_characters > len(text) else 0
            self.lines.append(
                _Line(text, flags & ~(LINKS | _HIDDEN | _CODE) | link_flag, label)
            )
        self._pieces, self._link_characters = [], 0

    def labels_around_story(self) -> set[int]:
        """Return the main content's label and its ancestors.

        Picks the label with the most text among those with a headline, falling back to unlabeled text and forms.
        """
        lines = [
            line for line in self.lines if not line.marks & (FURNITURE | IN_HEADER)
        ]
        text_lengths = Counter()
        paragraph_counts = Counter(
            line.label for line in lines if line.marks & PLAIN_PROSE
        )
        for line in lines:
            text_lengths[line.label] += 0 if line.marks & LINKS else len(line.text)
        headline_labels = sorted(
            {line.label for line in lines if line.marks & HEADLINE}
        )
        form_labels = sorted(
            label for label in self._form_labels if paragraph_counts[label] > 1
        )
        labels = [
            max(headline_labels or [0, *form_labels], key=text_lengths.__getitem__)
        ]
        while labels[-1]:
            labels.append(self._outer_labels[labels[-1]])
        return set(labels)


def _compute_flags(
    tag: str, attributes: dict[str, str | None], names: list[str], parent_flags: int
) -> int:
    """Compute the flags for text inside an element, given its parent's flags."""
    role = attributes.get("role")
    if (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        return parent_flags | _HIDDEN
    if tag in ("html", "body"):
        return 0
    if tag == "main" or role == "main":
        return parent_flags & ~(FURNITURE | IN_HEADER) | IN_MAIN

    flags = (
        parent_flags & ~(PLAIN_PROSE | HEADLINE) if tag in _BLOCK_TAGS else parent_flags
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        flags |= FURNITURE
    if tag == "header" or any(map(_SITE_HEADER.fullmatch, names)):
        flags |= IN_HEADER
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        flags |= IN_ARTICLE
    if tag in _PROSE_TAGS and flags & (IN_ARTICLE | IN_MAIN):
        flags &= ~IN_HEADER
    if tag in _PROSE_TAGS and not names:
        flags |= PLAIN_PROSE
    return flags | {
        "a": LINKS * ("href" in attributes),
        "h1": HEADLINE,
        "pre": _CODE,
        "code": _CODE,
    }.get(tag, 0)


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[0] in _MODIFIER_WORDS:
        return False
    keywords = set(words) - _QUALIFIERS
    return (
        not keywords.isdisjoint(_STRONG_BOILERPLATE_WORDS)
        or bool(keywords)
        and keywords <= _WEAK_BOILERPLATE_WORDS
    )
