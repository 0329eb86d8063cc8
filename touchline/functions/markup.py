"""Lenient HTML parser for finding elements in crawled pages with malformed markup."""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

# Matches all non-text tokens: comments, scripts and styles, declarations, tags, and a truncated final tag.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
         |(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)
         |[!?][^>]*+>?
         |(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>
         |/?[a-z].*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Named entities in attributes require a semicolon, so that a URL like "?a=1&copy=2" is left unchanged.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")
# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

DOCUMENT_ROOT = -1


class ParsedPage:
    """A parsed HTML page whose elements are identified by the token index of their start tag.

    An end tag closes the nearest open element with the same name and all its descendants. Unmatched end tags are
    ignored, and unclosed elements in a truncated page extend to the end of the page.
    """

    def __init__(self, html: str):
        parts = _MARKUP.split(html)
        self._texts = parts[0::4]
        tags = parts[2::4]
        self._attribute_texts = parts[3::4]
        self._starts, self._ends = _match_tags(tags, self._attribute_texts)
        self._parsed: dict[str, dict[str, str]] = {}

    def elements(self, tag: str, ancestor: int = DOCUMENT_ROOT) -> list[int]:
        """Return all ``tag`` elements under ``ancestor``, in document order."""
        starts = self._starts[tag]
        return starts[
            bisect_left(starts, ancestor + 1) : bisect_left(
                starts, self._ends[ancestor]
            )
        ]

    def with_classes(
        self, tag: str, classes: str, ancestor: int = DOCUMENT_ROOT
    ) -> Iterator[int]:
        """Iterate over the ``tag`` elements whose class list equals ``classes``, ignoring whitespace differences."""
        expected_classes = classes.split()
        return (
            element
            for element in self.elements(tag, ancestor)
            if self.classes(element) == expected_classes
        )

    def having_class(
        self, tag: str, class_name: str, ancestor: int = DOCUMENT_ROOT
    ) -> list[int]:
        """Return the ``tag`` elements whose class list contains ``class_name``."""
        return [
            element
            for element in self.elements(tag, ancestor)
            if class_name in self.classes(element)
        ]

    def classes(self, element: int) -> list[str]:
        """Return an element's classes, in order."""
        return self.attribute(element, "class").split()

    def attribute(self, element: int, name: str) -> str:
        """Return an attribute's unescaped value, or an empty string if it is missing."""
        text = self._attribute_texts[element]
        if text not in self._parsed:
            self._parsed[text] = {
                key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(text)
            }
        value = self._parsed[text].get(name, "")
        return (
            _ATTRIBUTE_ENTITY.sub(lambda entity: _safe_unescape(entity[0]), value)
            if "&" in value
            else value
        )

    def text(self, element: int, strip: bool = True) -> str:
        """Concatenate an element's unescaped text nodes, stripping whitespace from each if ``strip`` is true."""
        text_nodes = map(
            _safe_unescape, self._texts[element + 1 : self._ends[element] + 1]
        )
        return "".join(map(str.strip, text_nodes) if strip else text_nodes)


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity exceeded Python's digit limit for int conversion. One bad page must not fail the job.
        return text


def _match_tags(
    tags: list[str | None], attribute_texts: list[str | None]
) -> tuple[dict[str, list[int]], list[int]]:
    """Return start tag indices by tag name and the end tag index for each start index. Runs in linear time."""
    starts = defaultdict(list)
    ends = [len(tags)] * (len(tags) + 1)
    open_stack = []
    unmatched_starts = defaultdict(list)
    for index, tag in enumerate(tags):
        if tag is None:
            continue
        name = tag.lower()
        if name[0] != "/":
            starts[name].append(index)
            if name in _VOID_TAGS or attribute_texts[index].endswith("/"):
                ends[index] = index
            else:
                open_stack.append(index)
                unmatched_starts[name].append(index)
            continue
        candidates = unmatched_starts[name[1:]]
        while candidates and ends[candidates[-1]] < index:
            candidates.pop()
        if candidates:
            start = candidates.pop()
            while ends[start] > index:
                ends[open_stack.pop()] = index
    return starts, ends
