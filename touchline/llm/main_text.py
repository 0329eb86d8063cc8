"""Extract the main text of web pages by diffing each page against its nearest neighbor on the same host.

Pages that are adjacent in a site's path order share a template, so each page's lines are aligned with those of its
neighbor (the partner) by longest common subsequence and the shared lines are removed. Markup handles two cases that
a diff cannot: ads, menus and comments that vary between pages are still removed if they are marked up as such, and
a plain paragraph inside ``<article>`` is kept even if it also appears in the partner's article.
"""

import functools
import os
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import html_lines as markup
from touchline.llm.alignment import lcs_mask
from touchline.llm.batches import slice_batches, text_or_empty
from touchline.llm.ranges import ROWS_PER_RANGE, assign_key_ranges
from touchline.llm.url_parts import extract_host, extract_path
from touchline.scaling.scratch import materialize

_ROUTED_SCHEMA = "range int, key string, is_own boolean, page_id bigint, url string, lines string, marks binary"
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "text": "string",
        "partner_id": "int64",
        "n_shared_lines": "int64",
    }
)
_KEY_SEPARATOR = "\x01"
_PAGES_PER_BATCH = 64


class Page(NamedTuple):
    """A parsed page. ``is_own`` is false for a boundary neighbor replicated from another partition."""

    key: str
    is_own: bool
    page_id: int | None
    url: str | None
    lines: list[str]
    marks: bytes

    @property
    def host(self) -> str:
        return self.key.partition(_KEY_SEPARATOR)[0]


class _DuplicateRun(NamedTuple):
    """Consecutive pages on a host with identical HTML: the first, the last, and row counts excluding replicas."""

    first: Page
    last: Page
    members: Counter


def extract_main_text(
    pages: DataFrame, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text``, ``n_chars``, ``partner_id`` and ``n_shared_lines`` for each row.

    ``text`` holds the blocks retained from the full ``html``, in page order and separated by blank lines. The partner
    is the nearest preceding or following page in path order with different HTML, whichever shares the longer path
    prefix; ties go to the preceding page. A page with the same article is never used as a partner. Without a partner
    (e.g. a host's only page or a URL with no host), extraction uses markup alone. Null HTML is treated as empty.
    Duplicate rows produce duplicate results, other columns are ignored, and empty input produces empty output.

    Parsed lines are shuffled once, into range partitions of about ``rows_per_range`` pages. A large host or a long run
    of duplicates spans multiple partitions, and the result does not depend on the partition boundaries.
    """
    keyed_pages = pages.select(
        _url_sort_key().alias("key"),
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        text_or_empty("html"),
    ).toDF("key", "page_id", "url", "html")
    lower_bounds, replica_ranges = _plan_range_partitions(
        materialize(keyed_pages.select("key")), rows_per_range
    )
    routed_pages = keyed_pages.mapInArrow(
        functools.partial(_parse_and_route, lower_bounds, replica_ranges),
        _ROUTED_SCHEMA,
    )
    sorted_pages = routed_pages.repartitionById(
        len(lower_bounds) or 1, "range"
    ).sortWithinPartitions("key")
    extracted = sorted_pages.mapInArrow(
        _extract_partition,
        "page_id bigint, url string, text string, partner_id bigint, n_shared_lines bigint",
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def select_main_lines(page: Page, shared_mask: Iterable[bool]) -> list[str]:
    """Drop shared lines and boilerplate, then any lines outside ``<main>`` and the headline's article.

    The article filter is skipped if there is no headline or one is outside all articles, as they may be teasers.
    """
    content_lines = [
        (line, flags)
        for line, flags, is_shared in zip(
            page.lines, page.marks, shared_mask, strict=True
        )
        if (not is_shared or _is_article_prose(flags)) and not _is_boilerplate(flags)
    ]
    if main_flags := [flags for _, flags in content_lines if flags & markup.IN_MAIN]:
        has_headline = any(flags & markup.HEADLINE for flags in main_flags)
        keep_mask = markup.IN_MAIN if has_headline else markup.IN_MAIN | markup.HEADLINE
        content_lines = [
            (line, flags) for line, flags in content_lines if flags & keep_mask
        ]
    if {
        flags & markup.IN_ARTICLE
        for _, flags in content_lines
        if flags & markup.HEADLINE
    } == {markup.IN_ARTICLE}:
        content_lines = [
            (line, flags) for line, flags in content_lines if flags & markup.IN_ARTICLE
        ]
    return [line for line, _ in content_lines]


def _is_article_prose(flags: int) -> bool:
    is_prose = (
        flags & markup.HEADLINE
        or flags & markup.PLAIN_PROSE
        and not flags & markup.LINKS
    )
    return bool(flags & markup.IN_ARTICLE and is_prose)


def _is_boilerplate(flags: int) -> bool:
    is_link_list = flags & markup.LINKS and not flags & markup.IN_ARTICLE
    return bool(flags & (markup.FURNITURE | markup.IN_HEADER) or is_link_list)


def _url_sort_key() -> Column:
    """Build a string key that sorts pages by host, path and id, and ends with a digest of the host and HTML."""
    host = extract_host(text_or_empty("url"))
    padded_id = F.lpad(F.col("page_id").cast("string"), 20, "0")
    digest = F.md5(F.concat_ws(_KEY_SEPARATOR, host, text_or_empty("html")))
    return F.concat_ws(
        _KEY_SEPARATOR, host, extract_path(text_or_empty("url")), padded_id, digest
    )


def _content_digest(key: str) -> str:
    return key.rpartition(_KEY_SEPARATOR)[2]


def _plan_range_partitions(
    keys: DataFrame, rows_per_range: int
) -> tuple[list[str], dict[str, list[int]]]:
    """Return each range's lower bound and a mapping from page key to the ranges that need a replica of that page.

    Each range needs the nearest page on either side whose content differs from that of its own boundary page.
    """
    digest = F.substring_index("key", _KEY_SEPARATOR, -1)
    digest_groups = assign_key_ranges(keys, rows_per_range).groupBy("range", digest)
    bounds_by_range = digest_groups.agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    ).groupBy("range")
    # At each end of a range, take the boundary page and the closest page to it with different content.
    boundary_keys = (
        F.slice(F.sort_array(F.collect_list(bound), bound == "first"), 1, 2)
        for bound in ("first", "last")
    )
    ranges = sorted(
        (head_keys, tail_keys)
        for _, head_keys, tail_keys in bounds_by_range.agg(*boundary_keys).collect()
    )
    replica_ranges = defaultdict(list)
    for step in (1, -1):
        candidate_keys = []
        for range_id in range(len(ranges))[::step]:
            entry_keys, exit_keys = ranges[range_id][::step]
            for key in [
                key
                for key in candidate_keys
                if _content_digest(key) != _content_digest(entry_keys[0])
            ][:1]:
                replica_ranges[key].append(range_id)
            candidate_keys = [
                *exit_keys,
                *(
                    key
                    for key in candidate_keys
                    if _content_digest(key) != _content_digest(exit_keys[0])
                ),
            ][:2]
    return [head_keys[0] for head_keys, _ in ranges], dict(replica_ranges)


def _parse_and_route(
    firsts: list[str], visits: dict[str, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse each page and route its lines to its primary range and any ranges that need a replica.

    ``firsts`` holds each range's lower bound, and ``visits`` maps page keys to their replica ranges.
    """
    for batch in slice_batches(batches, "html"):
        row_indices, range_ids, is_own = [], [], []
        for row_index, key in enumerate(batch["key"].to_pylist()):
            primary_range = bisect_right(firsts, key) - 1
            for range_id in (primary_range, *visits.get(key, ())):
                row_indices.append(row_index)
                range_ids.append(range_id)
                is_own.append(range_id == primary_range)
        lines, flags = zip(*map(markup.text_lines, batch["html"].to_pylist()))
        parsed = {name: batch[name] for name in ("key", "page_id", "url")}
        parsed |= {"lines": pa.array(map("\n".join, lines)), "marks": pa.array(flags)}
        columns = {name: column.take(row_indices) for name, column in parsed.items()}
        yield pa.record_batch(
            {
                "range": pa.array(range_ids, pa.int32()),
                "key": columns.pop("key"),
                "is_own": is_own,
                **columns,
            }
        )


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batched(_diff_pages(_iter_pages(batches)), _PAGES_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=_EXTRACTED_SCHEMA)


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[Page]:
    for batch in slice_batches(batches, "lines"):
        for *metadata, lines, flags in zip(
            *(batch[name].to_pylist() for name in Page._fields)
        ):
            yield Page(*metadata, lines.split("\n") if lines else [], flags)


def _group_duplicate_runs(pages: Iterator[Page]) -> Iterator[_DuplicateRun]:
    for _, duplicates in groupby(pages, key=lambda page: _content_digest(page.key)):
        first, row_counts = None, Counter()
        for last in duplicates:
            first = first or last
            row_counts[last.key, last.page_id, last.url] += last.is_own
        yield _DuplicateRun(first, last, +row_counts)


def _diff_pages(pages: Iterator[Page]) -> Iterator[tuple]:
    """Diff a partition's sorted pages using a sliding window of three duplicate runs."""
    previous_run, current_run = None, None
    for next_run in chain(_group_duplicate_runs(pages), [None]):
        if current_run:
            yield from _diff_run(
                current_run,
                [previous_run and previous_run.last, next_run and next_run.first],
            )
        previous_run, current_run = current_run, next_run


def _diff_run(run: _DuplicateRun, neighbors: list[Page | None]) -> Iterator[tuple]:
    page = run.first
    host_neighbors = {
        other.key: other
        for other in neighbors
        if other and page.host and other.host == page.host
    }
    markup_only_lines = select_main_lines(page, [False] * len(page.lines))

    @functools.cache
    def diff_with_neighbor(key: str) -> tuple | None:
        partner = host_neighbors[key]
        shared_mask = lcs_mask(page.lines, partner.lines)
        remaining_lines = select_main_lines(page, shared_mask.tolist())
        return (
            None
            if _is_duplicate_article(page, partner, markup_only_lines, remaining_lines)
            else (remaining_lines, partner.page_id, int(shared_mask.sum()))
        )

    for (key, page_id, url), count in run.members.items():
        ranked_keys = sorted(
            host_neighbors,
            key=lambda other_key: -len(os.path.commonprefix([key, other_key])),
        )
        lines, *diff_metadata = next(
            filter(None, map(diff_with_neighbor, ranked_keys)),
            (markup_only_lines, None, 0),
        )
        yield from repeat((page_id, url, "\n\n".join(lines), *diff_metadata), count)


def _is_duplicate_article(
    page: Page, partner: Page, markup_only_lines: list[str], remaining_lines: list[str]
) -> bool:
    """Return whether the diff leaves no text, or leaves under 10% and the partner contains the page's headlines."""
    headlines = [
        line for line, flags in zip(page.lines, page.marks) if flags & markup.HEADLINE
    ]
    same_headline = bool(headlines) and set(headlines).issubset(partner.lines)
    return (
        not remaining_lines
        or same_headline
        and 10 * sum(map(len, remaining_lines)) < sum(map(len, markup_only_lines))
    )
