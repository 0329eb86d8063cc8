"""Test reading Parquet directories with mixed file schemas, using PyArrow as the reference."""

import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from touchline.sources import footers
from touchline.sources.parquet import read_parquet
from touchline.sources.tables import import_table

COMPETITIONS = ["São Paulo/1=%41+[a]*", "007", "", None]
# DST edge cases in America/New_York: the first timestamp does not exist and the second is ambiguous.
TIMES = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(2024, 11, 3, 5, 30), None]


def write(directory, name, **columns):
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), directory / name)


@pytest.fixture
def mixed_folder(tmp_path):
    rows = [(competition, time) for competition in COMPETITIONS for time in TIMES]
    for index, unit in enumerate(["ns", "us", "ms"]):
        times = pa.array([time for _, time in rows], pa.timestamp("us")).cast(
            pa.timestamp(unit), safe=False
        )
        columns = {
            "match_id": range(100 * index, 100 * index + len(rows)),
            "match_date": times,
        }
        columns |= {"competition": [name for name, _ in rows]} | (
            {"stadium": ["Ground"] * len(rows)} if index else {}
        )
        table = pa.table(dict(reversed(columns.items())) if unit == "us" else columns)
        pq.write_to_dataset(
            table,
            tmp_path / "old",
            ["competition"],
            basename_template=f"{unit} [{{i}}].parquet",
        )
    (tmp_path / "old" / "_SUCCESS").write_text("not a table")
    return tmp_path / "old"


@pytest.mark.parametrize("in_tasks", [True, False])
def test_partitioned_read_with_mixed_timestamp_units_matches_arrow(
    spark, mixed_folder, monkeypatch, in_tasks
):
    monkeypatch.setattr(footers, "opens_in_tasks", lambda path: in_tasks)
    schema = pa.schema(
        {
            "match_id": "int64",
            "match_date": pa.timestamp("us"),
            "stadium": "str",
            "competition": "str",
        }
    )
    partitioning = ds.partitioning(
        pa.schema([schema.field("competition")]), flavor="hive"
    )
    expected = (
        ds.dataset(mixed_folder, schema, partitioning=partitioning)
        .to_table()
        .to_pylist()
    )
    assert {row["competition"] for row in expected} == set(COMPETITIONS)
    assert [
        len(layout.files)
        for layout in footers.discover_file_layouts(spark, str(mixed_folder))
    ] == [4, 4, 4]
    assert_same_rows(read_parquet(spark, str(mixed_folder)), expected)


def test_filters_and_projections_are_pushed_down(spark, mixed_folder):
    df = read_parquet(spark, str(mixed_folder))
    for file in mixed_folder.glob("competition=S*/*"):
        file.write_bytes(b"spoilt for this test")
    filtered_df = df.where("competition = '007' AND match_id > 100").select("match_id")
    assert sorted(row.match_id for row in filtered_df.collect()) == [
        103,
        104,
        105,
        203,
        204,
        205,
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("GreaterThan(match_id,100)")
        == plan.count("ReadSchema: struct<match_id:bigint>")
        == 3
    )


def test_import_writes_uniform_schema_without_modifying_source(
    spark, mixed_folder, tmp_path
):
    original_bytes = {
        file: file.read_bytes() for file in mixed_folder.rglob("*.parquet")
    }
    imported_df = import_table(spark, str(mixed_folder), str(tmp_path / "new"))
    assert_same_rows(imported_df, read_parquet(spark, str(mixed_folder)))
    (schema,) = {
        pq.read_schema(file).remove_metadata()
        for file in (tmp_path / "new").glob("part-*")
    }
    assert schema.field("match_date").type == pa.timestamp("us") and len(schema) == 4
    for target in (mixed_folder, mixed_folder / "inside", tmp_path):
        with pytest.raises(ValueError, match="apart"):
            import_table(spark, str(mixed_folder), str(target))
    assert {
        file: file.read_bytes() for file in mixed_folder.rglob("*.parquet")
    } == original_bytes


def test_schema_merge_widens_conflicting_types(spark, tmp_path):
    old_columns = {
        "match_id": pa.array([1], pa.int32()),
        "goals": [2],
        "round": [7],
        "fee": [Decimal("1.5")],
        "kick.off": [TIMES[1].replace(tzinfo=UTC)],
        "day": [date(2024, 5, 6)],
        "note": [None],
        "lineup": [[{"name": "Ana", "goals": 1}, None]],
        "bench": [[]],
        "odds": pa.array([[("home", 2)]], pa.map_(pa.string(), pa.int8())),
        "extra": [{"a": 1}],
    }
    new_columns = {
        "Match_ID": [2**40],
        "goals": [2.5],
        "round": ["Final"],
        "fee": [Decimal("1000.25")],
        "kick.off": pa.array([TIMES[0]], pa.timestamp("ns")),
        "day": [TIMES[0]],
        "note": [True],
        "lineup": [[{"red_card": True, "name": "Bia"}]],
        "bench": [["Cris"]],
        "odds": pa.array([[("draw", 3.5)]], pa.map_(pa.string(), pa.float64())),
        "extra": ["none"],
    }
    write(tmp_path, "a.parquet", **old_columns, competition=["own column"])
    write(tmp_path, "competition=cup/year=2024/b.parquet", **new_columns)
    rows = collect_by_key(read_parquet(spark, str(tmp_path)))
    assert {name: (value, rows[2**40][name]) for name, value in rows[1].items()} == {
        "match_id": (1, 2**40),
        "goals": (2.0, 2.5),
        "round": ("7", "Final"),
        "fee": (Decimal("1.5"), Decimal("1000.25")),
        "kick.off": (TIMES[1], TIMES[0]),
        "day": (datetime(2024, 5, 6), TIMES[0]),
        "note": (None, True),
        "lineup": (
            [{"name": "Ana", "goals": 1, "red_card": None}, None],
            [{"name": "Bia", "goals": None, "red_card": True}],
        ),
        "bench": ([], ["Cris"]),
        "odds": ([("home", 2.0)], [("draw", 3.5)]),
        "extra": ('{"a":1}', "none"),
        "competition": ("own column", "cup"),
        "year": (None, "2024"),
    }


def test_type_widening_preserves_integer_and_decimal_precision(spark, tmp_path):
    large = pa.array([10**35], pa.decimal128(38, 0))
    fractional = pa.array([Decimal("0.125")], pa.decimal128(38, 3))
    write(
        tmp_path,
        "a",
        match_id=pa.array([2**64 - 1], pa.uint64()),
        fee=[Decimal("0.01")],
        odd=large,
    )
    write(tmp_path, "b", match_id=[2**53 + 1], fee=[2**63 - 1], odd=fractional)
    write(
        tmp_path,
        "c",
        match_id=pa.array([-1], pa.int8()),
        fee=[Decimal("0.00001")],
        odd=[None],
    )
    assert sorted(read_parquet(spark, str(tmp_path)).collect()) == [
        (-1, Decimal("0.00001"), None),
        (2**53 + 1, 2**63 - 1, "0.125"),
        (2**64 - 1, Decimal("0.01"), str(10**35)),
    ]


def test_duration_and_time_columns_are_consistent_across_units(spark, tmp_path):
    delays = [timedelta(minutes=90), timedelta(days=-3, seconds=1), None]
    times_ms = pa.array([66_600_250, 0, None], pa.time32("ms"))
    for unit in ("s", "ms", "us", "ns"):
        times = times_ms.cast(pa.time64(unit)) if unit in ("us", "ns") else times_ms
        breaks = pa.array([[delay] for delay in delays], pa.list_(pa.duration(unit)))
        write(
            tmp_path,
            unit,
            row=range(3),
            delay=pa.array(delays, pa.duration(unit)),
            breaks=breaks,
            at=times,
        )
    expected = zip(
        range(3),
        delays,
        ([delay] for delay in delays),
        ["18:30:00.25", "00:00:00", None],
    )
    imported_df = import_table(spark, str(tmp_path), f"{tmp_path}-imported")
    assert imported_df.orderBy("row").collect() == [
        row for row in expected for _ in range(4)
    ]


def test_reads_uuids_and_all_float16_values(spark, tmp_path):
    floats = np.arange(2**16, dtype=np.uint16).view(np.float16)
    ids = [uuid.uuid5(uuid.NAMESPACE_URL, str(row)) for row in range(len(floats))]
    write(
        tmp_path,
        "a",
        row=range(len(floats)),
        share=floats,
        id=pa.array([uid.bytes for uid in ids], pa.uuid()),
    )
    write(
        tmp_path,
        "b",
        row=[-1],
        share=pa.nulls(1, pa.float16()),
        id=pa.array([None], pa.uuid()),
    )
    actual = read_parquet(spark, str(tmp_path)).toArrow().sort_by("row")
    assert (
        actual["id"].to_pylist() == [None, *map(str, ids)]
        and not actual["share"][0].is_valid
    )
    np.testing.assert_array_equal(
        actual["share"][1:].to_numpy(), floats.astype(np.float32), strict=True
    )


def test_unsupported_column_type_does_not_affect_other_columns(spark, tmp_path):
    int_types = [f"{sign}int{bits}" for sign in ("", "u") for bits in (8, 16, 32, 64)]
    columns = {name: pa.array([np.iinfo(name).max], name) for name in int_types} | {
        "flag": [True],
        "single": pa.array([0.5], pa.float32()),
        "fee": [Decimal("10.25")],
        "day": pa.array([date(2024, 5, 6)], pa.date64()),
        "local": pa.array(TIMES[1:2], pa.timestamp("s")),
        "zoned": pa.array(TIMES[:1], pa.timestamp("us", "America/Sao_Paulo")),
        "category": pa.array(["Série A"]).dictionary_encode(),
        "text": pa.array(["é"], pa.large_string()),
        "json": pa.array(["{}"], pa.json_()),
        "bytes": pa.array([b"\xff\0"], pa.binary(2)),
        "score": pa.array([[2, 1]], pa.list_(pa.int8(), 2)),
        "odds": pa.array(
            [[("home", [{"at": 2.5}])]],
            pa.map_(pa.string(), pa.large_list(pa.struct({"at": "double"}))),
        ),
    }
    write(tmp_path, "plain", **columns)
    write(tmp_path, "refused", **columns, at=pa.array([1], pa.time64("us")))
    actual = read_parquet(spark, str(tmp_path / "refused"))
    expected = spark.read.parquet(str(tmp_path / "plain"))
    assert (actual.drop("at").dtypes, actual.drop("at").collect()) == (
        expected.dtypes,
        expected.collect(),
    )


def test_int96_timestamps_are_timezone_aware_only_if_written_by_spark(spark, tmp_path):
    pq.write_table(
        pa.table({"match_date": TIMES}),
        tmp_path / "arrow",
        use_deprecated_int96_timestamps=True,
    )
    df = read_parquet(spark, str(tmp_path / "arrow"))
    assert (
        df.dtypes == [("match_date", "timestamp_ntz")]
        and [time for (time,) in df.collect()] == TIMES
    )
    tz_aware_df = spark.range(3).selectExpr("timestamp_seconds(id) AS match_date")
    tz_aware_df.write.parquet(str(tmp_path / "spark"))
    assert read_parquet(spark, str(tmp_path / "spark")).dtypes == tz_aware_df.dtypes


def test_partition_column_overrides_data_column_case_insensitively(spark, tmp_path):
    write(tmp_path, "Competition=cup/a", match_id=[1], competition=["own column"])
    write(tmp_path, "competition=league/b", match_id=[2])
    assert sorted(read_parquet(spark, str(tmp_path)).collect()) == [
        (1, "cup"),
        (2, "league"),
    ]


def test_reads_spark_partitioned_table_and_rejects_empty_directory(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "a b/c=%41+d:e"), (2, "1.0"), (3, None)],
        "match_id bigint, competition string",
    )
    df.write.partitionBy("competition").parquet(str(tmp_path / "my table"))
    assert_same_rows(read_parquet(spark, str(tmp_path / "my table")), df)
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_parquet(spark, str(tmp_path / "empty"))
