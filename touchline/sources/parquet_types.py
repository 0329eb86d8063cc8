"""Handle Parquet types that Spark rejects or misreads by scanning their raw numbers or bytes and converting them.

A leaf is a primitive column of a file, at any nesting depth. Its kind determines which conversion it needs, if any.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from touchline.functions.dates import from_microseconds

# Footer metadata key that identifies files written by Spark.
SPARK_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"

_TIME_UNIT_ABBREVIATIONS = {
    "milliseconds": "ms",
    "microseconds": "us",
    "nanoseconds": "ns",
}
_MICROSECONDS_PER_UNIT = {"s": 1_000_000, "ms": 1_000, "us": 1}

# The Spark type used to scan a leaf: by bit width for integer logical types, otherwise by physical type.
_INTEGER_TYPES_BY_WIDTH = {
    8: ByteType(),
    16: ShortType(),
    32: IntegerType(),
    64: LongType(),
    128: DecimalType(20, 0),
}
_PHYSICAL_TO_SPARK_TYPE = {
    "BOOLEAN": BooleanType(),
    "INT32": IntegerType(),
    "INT64": LongType(),
    "INT96": TimestampType(),
    "FLOAT": FloatType(),
    "DOUBLE": DoubleType(),
    "BYTE_ARRAY": BinaryType(),
    "FIXED_LEN_BYTE_ARRAY": BinaryType(),
}


def leaf_kinds(footer: pq.FileMetaData) -> list[list[str]]:
    """Return the leaf kinds of each column in a file, in depth-first order."""
    leaves = iter(footer.schema)
    written_by_spark = SPARK_METADATA_KEY in (footer.metadata or {})
    arrow_schema = footer.schema.to_arrow_schema()
    return [
        [
            _classify_leaf(next(leaves), leaf_type, written_by_spark)
            for leaf_type in _flatten_leaf_types(column.type)
        ]
        for column in arrow_schema
    ]


def infer_storage_schema(footer: pq.FileMetaData) -> StructType:
    """Return a schema that lets Spark scan the file, regardless of its logical types."""
    return _build_nested_type(
        pa.struct(footer.schema.to_arrow_schema()),
        map(_get_storage_type, footer.schema),
    )


def needs_conversion(kinds: list[str]) -> bool:
    """Return whether any of these leaf kinds needs a conversion that Spark doesn't do natively."""
    return not _CONVERTERS.keys().isdisjoint(kinds)


def convert_stored_value(
    value: Column, storage_type: DataType, kinds: Iterator[str]
) -> Column:
    """Recursively convert a value scanned with :func:`infer_storage_schema`, consuming one of ``kinds`` per leaf."""
    match storage_type:
        case StructType():
            fields = [
                convert_stored_value(value[field.name], field.dataType, kinds).alias(
                    field.name
                )
                for field in storage_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value,
                lambda item: convert_stored_value(
                    item, storage_type.elementType, kinds
                ),
            )
        case MapType():
            entry_type = (
                StructType()
                .add("key", storage_type.keyType)
                .add("value", storage_type.valueType)
            )
            return F.map_from_entries(
                convert_stored_value(F.map_entries(value), ArrayType(entry_type), kinds)
            )
    return converter(value) if (converter := _CONVERTERS.get(next(kinds))) else value


def _flatten_leaf_types(data_type: pa.DataType) -> list[pa.DataType]:
    storage_type = getattr(data_type, "storage_type", data_type)
    return [
        leaf_type
        for i in range(storage_type.num_fields)
        for leaf_type in _flatten_leaf_types(storage_type.field(i).type)
    ] or [storage_type]


def _build_nested_type(
    data_type: pa.DataType, leaf_types: Iterator[DataType]
) -> DataType:
    storage_type = getattr(data_type, "storage_type", data_type)
    if pa.types.is_struct(storage_type):
        return StructType(
            [
                StructField(field.name, _build_nested_type(field.type, leaf_types))
                for field in storage_type
            ]
        )
    if pa.types.is_map(storage_type):
        return MapType(
            _build_nested_type(storage_type.key_type, leaf_types),
            _build_nested_type(storage_type.item_type, leaf_types),
        )
    return (
        ArrayType(_build_nested_type(storage_type.value_type, leaf_types))
        if storage_type.num_fields
        else next(leaf_types)
    )


def _classify_leaf(
    leaf: pq.ColumnSchema, arrow_type: pa.DataType, written_by_spark: bool
) -> str:
    # Parquet stores durations as plain integers. The unit is only recorded in the Arrow schema in the footer.
    if pa.types.is_duration(arrow_type):
        return f"duration in {arrow_type.unit}"
    # Legacy INT96 timestamps have no time zone flag. Spark's are UTC-adjusted; Arrow and pandas read them as naive.
    if leaf.physical_type == "INT96" and not written_by_spark:
        return "local 96 bits"
    match json.loads(leaf.logical_type.to_json()):
        case {
            "Type": "Timestamp",
            "timeUnit": "nanoseconds",
            "isAdjustedToUTC": is_zoned,
        }:
            return "zoned nanoseconds" if is_zoned else "local nanoseconds"
        case {"Type": "Time", "timeUnit": unit}:
            return f"time of day in {_TIME_UNIT_ABBREVIATIONS[unit]}"
    return str(leaf.logical_type)


def _get_storage_type(leaf: pq.ColumnSchema) -> DataType:
    match json.loads(leaf.logical_type.to_json()):
        case {"Type": "String" | "Enum" | "JSON"}:
            return StringType()
        case {"Type": "Decimal", "precision": precision, "scale": scale}:
            return DecimalType(precision, scale)
        case {"Type": "Int", "bitWidth": bits, "isSigned": is_signed}:
            return _INTEGER_TYPES_BY_WIDTH[bits if is_signed else 2 * bits]
        case {"Type": "Date"}:
            return DateType()
        case {
            "Type": "Timestamp",
            "timeUnit": "milliseconds" | "microseconds",
            "isAdjustedToUTC": is_zoned,
        }:
            return TimestampType() if is_zoned else TimestampNTZType()
    return _PHYSICAL_TO_SPARK_TYPE[leaf.physical_type]


def _to_microseconds(count: Column, unit: str) -> Column:
    if unit != "ns":
        return count.cast("bigint") * _MICROSECONDS_PER_UNIT[unit]
    # Use floor division: DIV alone rounds toward zero, which would move pre-1970 timestamps forward.
    return F.call_function("div", count, F.lit(1000)) - (count % 1000 < 0).cast("int")


def _to_duration(count: Column, unit: str) -> Column:
    return _to_microseconds(count, unit) * F.expr(
        "INTERVAL '0 00:00:00.000001' DAY TO SECOND"
    )


def _format_time_of_day(count: Column, unit: str) -> Column:
    # Skip the 11-character date prefix (assuming a four-digit year). Spark omits trailing zeros in the fraction.
    return F.substr(
        from_microseconds(_to_microseconds(count, unit)).cast("string"), F.lit(12)
    )


def _decode_float16(two_bytes: Column) -> Column:
    """Decode a little-endian half-precision float: 1 sign bit, 5 exponent bits and 10 fraction bits."""
    bits = F.conv(
        F.hex(F.concat(F.substring(two_bytes, 2, 1), F.substring(two_bytes, 1, 1))),
        16,
        10,
    ).cast("int")
    exponent = F.shiftright(bits, 10) % 32
    fraction = bits % 1024
    magnitude = (
        F.when(
            exponent == 31, F.when(fraction == 0, float("inf")).otherwise(float("nan"))
        )
        .when(exponent == 0, fraction * 2.0**-24)
        .otherwise((1024 + fraction) * F.pow(2.0, exponent - 25))
    )
    return F.when(bits < 2**15, magnitude).otherwise(-magnitude).cast("float")


def _format_uuid(sixteen_bytes: Column) -> Column:
    return F.regexp_replace(
        F.lower(F.hex(sixteen_bytes)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )


_CONVERTERS: dict[str, Callable[[Column], Column]] = {
    "local nanoseconds": lambda count: from_microseconds(_to_microseconds(count, "ns")),
    "zoned nanoseconds": lambda count: F.timestamp_micros(
        _to_microseconds(count, "ns")
    ),
    "local 96 bits": lambda timestamp: from_microseconds(F.unix_micros(timestamp)),
    **{
        f"duration in {unit}": partial(_to_duration, unit=unit)
        for unit in (*_MICROSECONDS_PER_UNIT, "ns")
    },
    **{
        f"time of day in {unit}": partial(_format_time_of_day, unit=unit)
        for unit in _TIME_UNIT_ABBREVIATIONS.values()
    },
    "Float16": _decode_float16,
    "UUID": _format_uuid,
    "Null": lambda _: F.lit(None),
}
