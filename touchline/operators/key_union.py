"""Schema inference for JSON records, producing a typed column for every key found in any record.

Types are inferred from counts of the value types at each path, with one aggregation per nesting level.
Paths are stored as data rather than Spark field names, so keys that differ only in case remain distinct.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from touchline.functions.columns import named
from touchline.scaling.scratch import materialize
from touchline.session import session_settings

# Limit on distinct (path, type) pairs per nesting level. Above it, the keys are data and shouldn't become columns.
MAX_FINDINGS = 20_000

_NUMERIC_TYPES = {"BIGINT", "DECIMAL", "DOUBLE"}
# Matches JSON text up to the next lone surrogate escape, skipping other escapes and valid surrogate pairs.
_LONE_SURROGATE_PATTERN = (
    r"(?i)\G((?:[^\\]|\\[^u]|\\ud[89ab]..\\ud[c-f]|\\u(?!d[89a-f]))*+)\\u...."
)
_SCALARS_SCHEMA = "array<struct<path string, value_type string, value string>>"


@dataclass
class JsonPathStats:
    """Value counts by type at one JSON path, plus the stats of its children. Array elements use the key None."""

    kinds: Counter = field(default_factory=Counter)
    inside: dict = field(default_factory=lambda: defaultdict(JsonPathStats))

    def data_type(self) -> DataType:
        """Infer the narrowest type for the values at this path, or string if types conflict or there are no values."""
        value_types = set(self.kinds)
        if value_types == {"OBJECT"}:
            # Parquet does not support empty structs.
            return self.fields() or MapType(StringType(), StringType())
        if value_types == {"ARRAY"}:
            return ArrayType(self.inside[None].data_type())
        if value_types and value_types <= _NUMERIC_TYPES:
            return LongType() if value_types == {"BIGINT"} else DoubleType()
        return BooleanType() if value_types == {"BOOLEAN"} else StringType()

    def fields(self) -> StructType:
        """Return a schema with one field per object key, ordered by descending non-null count."""
        keys = sorted(
            self.inside, key=lambda key: (-self.inside[key].kinds.total(), key)
        )
        return StructType(
            [StructField(key, self.inside[key].data_type()) for key in keys]
        )


def expand_json_keys(records: DataFrame) -> DataFrame:
    """Expand the JSON objects in the ``record`` column into one column per key, null where the key is missing.

    A column is ``boolean``, ``bigint`` or ``double`` if that type fits all its values, and a recursively typed array
    or struct if all are arrays or all are objects. Otherwise it is a string, with non-string values serialized as
    JSON. Duplicate keys keep the last value. Spark column names are case-insensitive, so colliding names get a numeric
    suffix; each field's metadata stores its original ``key``. Lone surrogate escapes are replaced with question marks.
    """
    passthrough_columns = [name for name in records.columns if name != "record"]
    # Replace lone surrogates before parsing: Spark would do so only after sorting the keys, then reject its own result.
    json_text = F.col("record")
    json_text = F.when(
        json_text.rlike(r"\\u[dD]"),
        F.regexp_replace(json_text, _LONE_SURROGATE_PATTERN, "$1?"),
    ).otherwise(json_text)
    with session_settings(
        records.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = materialize(records.withColumn("record", F.parse_json(json_text)))
    inferred_schema = collect_path_stats(parsed).fields()
    typed_record = (
        F.col("record")
        .cast(inferred_schema)
        .cast(_deduplicate_field_names(inferred_schema, passthrough_columns))
    )
    return parsed.withColumn("record", typed_record).select(
        *map(named, passthrough_columns), "record.*"
    )


def collect_path_stats(records: DataFrame) -> JsonPathStats:
    """Count the value types at each path of the variant column ``record``. Only counts are collected to the driver."""
    members = records.sparkSession.tvf.variant_explode(F.col("parent").outer())
    type_expr = "substring_index(substring_index(schema_of_variant(value), '<', 1), '(', 1) AS kind"
    root = JsonPathStats()
    level = records.selectExpr(
        "cast(array() AS array<string>) AS path", "record AS parent"
    )
    while True:
        level = level.lateralJoin(members).selectExpr(
            "array_append(path, key) AS path", "value AS parent", type_expr
        )
        type_counts = level.groupBy("path", "kind").count().take(MAX_FINDINGS + 1)
        if len(type_counts) > MAX_FINDINGS:
            raise ValueError(
                f"The records have too many different keys for a table, such as {type_counts[0].path}"
            )
        for path, value_type, value_count in type_counts:
            stats = reduce(lambda node, key: node.inside[key], path, root)
            if value_type != "VOID":
                stats.kinds[value_type] = value_count
        if not any(row.kind in ("OBJECT", "ARRAY") for row in type_counts):
            return root


def explode_scalars(table: DataFrame) -> DataFrame:
    """Explode a table from :func:`expand_json_keys` into one row per non-null scalar, including nested ones.

    Each row has the table's other columns, the scalar's JSON Pointer as ``path``, its ``value_type``, and its ``value``
    as a string.
    """
    json_fields = [
        struct_field for struct_field in table.schema if "key" in struct_field.metadata
    ]
    passthrough_columns = [
        named(struct_field.name)
        for struct_field in table.schema
        if struct_field not in json_fields
    ]
    record = F.struct(*(named(struct_field.name) for struct_field in json_fields))
    return table.select(
        *passthrough_columns,
        F.inline(_flatten_scalars(record, StructType(json_fields), F.lit(""))),
    ).filter("value IS NOT NULL")


def _deduplicate_field_names(
    data_type: DataType, reserved_names: Sequence[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed_schema = StructType()
    for name, struct_field in zip(
        _deduplicate_names(data_type.names, reserved_names), data_type
    ):
        renamed_schema.add(
            name,
            _deduplicate_field_names(struct_field.dataType),
            metadata={"key": struct_field.name},
        )
    return renamed_schema


def _deduplicate_names(
    keys: Sequence[str], reserved_names: Sequence[str]
) -> Iterable[str]:
    used_names = {"", *map(str.lower, reserved_names)}
    original_names = set(map(str.lower, keys))
    for key in keys:
        suffixed_names = (
            name
            for suffix in count(2)
            if (name := f"{key}_{suffix}").lower() not in original_names
        )
        name = next(
            name
            for name in chain([key], suffixed_names)
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        yield name


def _flatten_scalars(value: Column, data_type: DataType, path: Column) -> Column:
    empty_array = F.array().cast(_SCALARS_SCHEMA)

    def build_child_path(token: Column) -> Column:
        return F.concat_ws("/", path, token)

    def flatten_field(struct_field: StructField) -> Column:
        token = struct_field.metadata["key"].replace("~", "~0").replace("/", "~1")
        return _flatten_scalars(
            value[struct_field.name],
            struct_field.dataType,
            build_child_path(F.lit(token)),
        )

    match data_type:
        case StructType():
            return F.concat(empty_array, *map(flatten_field, data_type))
        case ArrayType():
            nested = F.transform(
                value,
                lambda item, index: _flatten_scalars(
                    item, data_type.elementType, build_child_path(index)
                ),
            )
            return F.coalesce(F.flatten(nested), empty_array)
        case MapType():
            return empty_array
    return F.array(F.struct(path, F.lit(data_type.simpleString()), value)).cast(
        _SCALARS_SCHEMA
    )
