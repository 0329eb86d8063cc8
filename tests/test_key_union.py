"""Tests for loading schemaless records, with the json module as the reference. Edge-case records are synthetic."""

import json
from contextlib import suppress

import pytest

from tests.support import build
from tests.support.compare import read_stored_rows
from touchline.operators import key_union
from touchline.queries.records import key_union_load_job

EDGE_CASE_RECORDS = [
    {
        "flag": True,
        "count": 1,
        "real": 1,
        "mixed": 5,
        "huge": 2**63,
        "list": [1, None],
        "deep": {"a": [[{"b": 1}]]},
    },
    {
        "flag": None,
        "count": -(2**63),
        "real": 2.5,
        "mixed": "5 x",
        "list": [],
        "deep": {"a": [None, []], "c": "é"},
    },
    {
        "mixed": {"a": [1, "2"]},
        "never": None,
        "empty": {},
        "cases": [{"x": 1}, {"X": "2"}],
        "whole": 1.0,
    },
    {
        "mixed": False,
        "Flag": "yes",
        "flag_2": 0,
        "doc_id": 7,
        "": 1,
        "a/b~c": 2,
        "d.`e` f": 3,
        "record": 4,
        "path": 5,
    },
    {},
]


def reference_infer_type(values: list) -> object:
    values = [value for value in values if value is not None]
    types = {
        float if type(value) is int and not -(2**63) <= value < 2**63 else type(value)
        for value in values
    }
    if types == {dict}:
        return {
            key: reference_infer_type([value.get(key) for value in values])
            for key in set().union(*values)
        }
    if types == {list}:
        return [reference_infer_type([item for value in values for item in value])]
    if types in ({float}, {int, float}):
        return "double"
    return "boolean" if types == {bool} else "bigint" if types == {int} else "string"


def reference_flatten_scalars(value, schema, path=""):
    if value is None:
        return
    if isinstance(schema, str):
        yield path, schema, value
        return
    for segment, item in value.items() if isinstance(value, dict) else enumerate(value):
        escaped = str(segment).replace("~", "~0").replace("/", "~1")
        yield from reference_flatten_scalars(
            item, schema[segment if isinstance(value, dict) else 0], f"{path}/{escaped}"
        )


def create_records_df(spark, json_strings):
    return spark.createDataFrame(
        list(enumerate(json_strings)), "doc_id bigint, record string"
    )


@pytest.mark.parametrize("data", ["medium_dir", "messy_dir", "tmp_path"])
def test_every_value_round_trips_with_its_widened_type(spark, request, data):
    data_dir = str(request.getfixturevalue(data))
    if data == "tmp_path":
        contents = [
            json.dumps({"matches": {"1": record}, "other": {"1": {"stray": 1}}})
            for record in EDGE_CASE_RECORDS
        ]
        contents += [
            None,
            '{"matches": {"1": {"cut": 1}}',
            '{"matches": {"1": {"count": "lost", "count": 3}, "2": 4}}',
        ]
        build.append_parquet_file(
            data_dir,
            "match_files",
            [{"file_id": n, "content": text} for n, text in enumerate(contents)],
        )
    records = {}
    for file in read_stored_rows(data_dir, "match_files"):
        with suppress(ValueError):
            table = json.loads(file["content"] or "").get("matches", {})
            records |= {
                (file["file_id"], key): record
                for key, record in table.items()
                if isinstance(record, dict)
            }
    schema = reference_infer_type(list(records.values()))
    expected = {
        (*key, path): typed_value
        for key, record in records.items()
        for path, *typed_value in reference_flatten_scalars(record, schema)
    }
    for *key, value_type, text in key_union_load_job(spark, data_dir).collect():
        expected_type, value = expected.pop(tuple(key))
        assert (value_type, text if isinstance(value, str) else json.loads(text)) == (
            expected_type,
            value,
        ), key
    assert records and not expected


def test_load_tolerates_unpaired_surrogates_and_extreme_numbers(spark):
    json_strings = [
        r'{"k\ud800": 1, "k\uDC01": 2, "kA": 3, "text": "\\ud800 😀 é \ud83d😀\ude00"}',
        json.dumps({"text": "long\n" * 200_000 + "\ud800", "number": 10**37}),
        '{"number": 0.12345678901234567890123}',
    ]
    expanded_df = key_union.expand_json_keys(
        create_records_df(spark, json_strings).coalesce(1)
    ).orderBy("doc_id")
    assert expanded_df.select("k?", "kA", "text", "number").collect() == [
        (2, 3, r"\ud800 😀 é ?😀?", None),
        (None, None, "long\n" * 200_000 + "?", 1e37),
        (None, None, None, 0.12345678901234568),
    ]


def test_rejects_too_many_distinct_keys(spark, monkeypatch):
    monkeypatch.setattr(key_union, "MAX_FINDINGS", 10)
    with pytest.raises(ValueError, match="too many different keys"):
        key_union.expand_json_keys(
            create_records_df(
                spark, [json.dumps({"goals": {minute: 1}}) for minute in range(11)]
            )
        )
