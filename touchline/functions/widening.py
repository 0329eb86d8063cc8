"""Type widening for columns that different tools have written with different data types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from touchline.functions.dates import from_microseconds

_INTEGRAL_DECIMAL_TYPE = DecimalType(19, 0)
_MAX_DECIMAL_PRECISION = 38


def common_type(one: DataType, other: DataType) -> DataType:
    """Return a common type that can represent values of both input types.

    Mixed integer types widen to ``bigint``, integers and decimals to a lossless decimal, and numeric types mixed
    with floats to ``double``. Mixed date and timestamp types widen to ``timestamp_ntz``. Struct fields are matched
    by case-insensitive name and kept in first-seen order. Incompatible types, and decimals that would exceed the
    maximum precision, fall back to ``string``.
    """
    match one, other:
        case StructType(), StructType():
            fields = {}
            for field in (*one, *other):
                existing = fields.get(field.name.lower(), field)
                fields[field.name.lower()] = StructField(
                    existing.name, common_type(existing.dataType, field.dataType)
                )
            return StructType(list(fields.values()))
        case ArrayType(), ArrayType():
            return ArrayType(common_type(one.elementType, other.elementType))
        case MapType(), MapType():
            return MapType(
                common_type(one.keyType, other.keyType),
                common_type(one.valueType, other.valueType),
            )
        case NullType(), _:
            return other
        case _ if other in (one, NullType()):
            return one
        case IntegralType(), IntegralType():
            return LongType()
        case DecimalType() | IntegralType(), DecimalType() | IntegralType():
            decimals = [
                dtype if isinstance(dtype, DecimalType) else _INTEGRAL_DECIMAL_TYPE
                for dtype in (one, other)
            ]
            int_digits = max(dtype.precision - dtype.scale for dtype in decimals)
            scale = max(dtype.scale for dtype in decimals)
            return (
                DecimalType(int_digits + scale, scale)
                if int_digits + scale <= _MAX_DECIMAL_PRECISION
                else StringType()
            )
        case NumericType(), NumericType():
            return DoubleType()
        case (
            DateType() | TimestampType() | TimestampNTZType(),
            DateType() | TimestampType() | TimestampNTZType(),
        ):
            return TimestampNTZType()
    return StringType()


def widen_value(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to a wider type from :func:`common_type`. Missing fields become null; timestamps convert in UTC."""
    if source.simpleString() == target.simpleString():
        return value
    match source, target:
        case StructType(), StructType():
            return F.when(
                value.isNotNull(), F.struct(*widen_fields(value, source, target))
            )
        case ArrayType(), ArrayType():
            return F.transform(
                value,
                lambda item: widen_value(item, source.elementType, target.elementType),
            )
        case MapType(), MapType():
            with_widened_keys = F.transform_keys(
                value, lambda key, _: widen_value(key, source.keyType, target.keyType)
            )
            return F.transform_values(
                with_widened_keys,
                lambda _, item: widen_value(item, source.valueType, target.valueType),
            )
        case StructType() | ArrayType() | MapType(), _:
            return F.to_json(value, {"timeZone": "UTC"})
        case TimestampType(), _:
            return from_microseconds(F.unix_micros(value)).cast(target)
    return value.cast(target)


def widen_fields(value: Column, source: StructType, target: StructType) -> list[Column]:
    """Return a struct's fields widened to the ``target`` schema, filling missing fields with null."""
    source_fields = {
        field.name.lower(): (value[field.name], field.dataType) for field in source
    }
    null_field = F.lit(None), NullType()
    return [
        widen_value(
            *source_fields.get(field.name.lower(), null_field), field.dataType
        ).alias(field.name)
        for field in target
    ]
