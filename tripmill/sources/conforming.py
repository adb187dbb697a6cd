"""Losslessly conform Parquet column names and types to a declared schema.

Field names may be snake_case (``agent_id``) or camelCase (``agentId``) and are matched case-insensitively at any
depth. Numeric types may be cast to strings or widened. Extra fields and field order are ignored.
"""

import re
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Maps each type to the types it can be widened to without loss.
_WIDENING_CASTS = {
    "tinyint": ("int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def find_type_mismatches(
    actual: DataType, declared: DataType, allow_casts: bool, field_path: str = ""
) -> Iterator[str]:
    """Yield a message for each missing field or incompatible type. ``allow_casts`` permits lossless casts."""
    if isinstance(actual, StructType) and isinstance(declared, StructType):
        for field in declared:
            child_path = f"{field_path}.{field.name}".lstrip(".")
            source_fields = _find_matching_fields(actual, field)
            if not source_fields:
                yield f"{child_path} is missing"
            for source_field in source_fields:
                yield from find_type_mismatches(
                    source_field.dataType, field.dataType, allow_casts, child_path
                )
    elif isinstance(actual, ArrayType) and isinstance(declared, ArrayType):
        yield from find_type_mismatches(
            actual.elementType, declared.elementType, allow_casts, field_path
        )
    elif actual != declared and not (
        allow_casts and _is_lossless_cast(actual, declared)
    ):
        yield f"{field_path} is {actual.simpleString()}, not {declared.simpleString()}"


def conform_columns(
    actual: StructType, declared: StructType, parent: Column | None = None
) -> list[Column]:
    """Return columns renamed and cast to the declared schema. The schemas must pass ``find_type_mismatches``."""

    def conform_field(field: StructField) -> Column:
        values = [
            _cast_to_declared(
                F.col(source.name) if parent is None else parent[source.name],
                source.dataType,
                field.dataType,
            )
            for source in _find_matching_fields(actual, field)
        ]
        return (values[0] if len(values) == 1 else F.coalesce(*values)).alias(
            field.name
        )

    return list(map(conform_field, declared))


def with_ntz_timestamps(data_type: DataType) -> DataType:
    """Recursively replace timestamps with ``TimestampNTZType``, so they read as UTC in any session time zone."""
    if isinstance(data_type, ArrayType):
        return ArrayType(with_ntz_timestamps(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_ntz_timestamps(field.dataType))
                for field in data_type
            ]
        )
    return TimestampNTZType() if data_type == TimestampType() else data_type


def with_camel_case_variants(declared: StructType) -> StructType:
    """Add camelCase field variants for streaming reads, where the schema must be set before files arrive."""
    return StructType(
        [
            *declared,
            *(f for f in _to_camel_case(declared) if f.name not in declared.names),
        ]
    )


def _to_camel_case(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_camel_case(data_type.elementType))
    if isinstance(data_type, StructType):
        names = (
            re.sub("_(.)", lambda match: match[1].upper(), name)
            for name in data_type.names
        )
        return StructType(
            [
                StructField(name, _to_camel_case(f.dataType))
                for name, f in zip(names, data_type)
            ]
        )
    return data_type


def _find_matching_fields(
    actual: StructType, declared: StructField
) -> list[StructField]:
    return [
        field
        for field in actual
        if field.name.replace("_", "").lower() == declared.name.replace("_", "")
    ]


def _is_lossless_cast(actual: DataType, declared: DataType) -> bool:
    is_numeric_to_string = isinstance(actual, NumericType) and declared == StringType()
    return (
        is_numeric_to_string
        or actual == NullType()
        or declared.simpleString() in _WIDENING_CASTS.get(actual.simpleString(), ())
    )


def _cast_to_declared(value: Column, actual: DataType, declared: DataType) -> Column:
    if actual == declared:
        return value
    if isinstance(actual, StructType):
        return F.when(
            value.isNotNull(), F.struct(*conform_columns(actual, declared, value))
        )
    if isinstance(actual, ArrayType):
        return F.transform(
            value,
            lambda element: _cast_to_declared(
                element, actual.elementType, declared.elementType
            ),
        )
    if isinstance(actual, FractionalType) and declared == StringType():
        # Cast whole numbers via bigint so that zone codes do not gain a decimal point or an exponent.
        int_value = value.try_cast("bigint")
        return F.when(int_value == value, int_value.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast(declared)
