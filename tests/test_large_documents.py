"""Tests for splitting one JSON store file across tasks, with the json module as the reference. All inputs are synthetic."""

import json
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tests.support.compare import assert_same_rows, run_duckdb_query, read_stored_rows
from touchline.functions import json_spans
from touchline.queries.records_sql import CLEAN_RECORDS
from touchline.sources import large_documents

EDGE_CASE_JSON = r"""
{"matches": {"1": {"lost": 1}, "5": {}}, "a, \"matches\": {": {"1": {"x": "}, \"2\": {"}},
 "list": [1, [2, {"3": 4}], "]"], "m\u0061tches" : {"7": {"round": "old"},
     "8": {"a": "\\", "a": "\\\"", "b": [[], {"c": [1.5e3, null]}]},"ç,😀":{"é":"\n"},
     "9": null, "7": {"round": "new"}, "": [true, false]}, "n": -1, "s": "\\\\\\\\", "other": {"7": {}, "10": {}}}
"""


def loaded(data: bytes, table: str = "matches") -> dict:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        store = json.loads(data.decode(), parse_constant=reject_constant)
    except ValueError:
        return {}
    return (
        store[table]
        if isinstance(store, dict) and isinstance(store.get(table), dict)
        else {}
    )


def generate_corrupted_copies(count: int) -> list[bytes]:
    rng = random.Random(0)
    original = EDGE_CASE_JSON.encode()
    offsets = (rng.randrange(len(original)) for _ in range(count))
    replacements = [b"", b"\xff", *(bytes([byte]) for byte in b'{}[]",:\\\n 0x')]
    return [
        original[:offset]
        + rng.choice(replacements)
        + original[offset + rng.randrange(3) :]
        for offset in offsets
    ]


def compute_split_points(data: bytes, range_bytes: int) -> list[tuple[int, str]]:
    offsets = range(0, len(data) + range_bytes, range_bytes)
    boundaries = sorted(
        {
            large_documents._skip_escapes(pa.BufferReader(data), offset)
            for offset in offsets
        }
    )
    return json_spans.find_split_points(
        json_spans.summarize_range(data[start:stop], start)
        for start, stop in pairwise(boundaries)
    )


def read_in_spans(data: bytes, range_bytes: int) -> dict:
    members, is_open = {}, False
    for (start, start_state), (stop, stop_state) in pairwise(
        compute_split_points(data, range_bytes)
    ):
        try:
            continued_section, new_section = json_spans.parse_sections(
                data[start:stop], start_state, stop_state, "matches"
            )
        except ValueError:
            return {}
        if is_open:
            members = members | continued_section.members
            is_open = not continued_section.closes
        if new_section:
            members = new_section.members
            is_open = not new_section.closes
    return members


def test_split_read_matches_json_module_for_every_range_size():
    assert loaded(EDGE_CASE_JSON.encode()).keys() == {"7", "8", "ç,😀", "9", ""}
    for text in (
        EDGE_CASE_JSON,
        json.dumps(json.loads(EDGE_CASE_JSON), indent=4),
        json.dumps(json.loads(EDGE_CASE_JSON), separators=",:"),
    ):
        for range_bytes in range(1, len(text) + 2):
            assert read_in_spans(text.encode(), range_bytes) == loaded(text.encode())


def test_split_read_matches_json_module_on_corrupted_input():
    original = EDGE_CASE_JSON.encode()
    documents = [
        *generate_corrupted_copies(2_500),
        *(original[:length] for length in range(len(original))),
        b"5",
        b"[" * 9_000,
    ]
    documents += [
        b"[%b]" % original,
        original + b"," + original,
        2 * original,
        b"\xef\xbb\xbf" + original,
        original.replace(b"-1", b"NaN"),
    ]
    for index, data in enumerate(documents):
        assert read_in_spans(data, 13 + index % 60) == loaded(data), data
    assert 500 < sum(map(bool, map(loaded, documents))) < 2_000


def test_span_size_is_bounded_in_any_table_and_stray_quotes_are_detected_before_parsing():
    record = {"name": 'Zé "},{', "lineup": [{"goals": 1}] * 3}
    data = json.dumps(
        {"log": [record] * 300, "matches": dict.fromkeys(range(300), record)}
    ).encode()
    assert (
        max(
            stop - start
            for (start, _), (stop, _) in pairwise(compute_split_points(data, 500))
        )
        < 600
    )
    assert (
        compute_split_points(
            data[:1_000] + b'"' + data[1_000:-1_000] + b'"' + data[-1_000:], 500
        )
        == []
    )
