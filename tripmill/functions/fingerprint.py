"""Fixed-size hashes for wide values that are only compared for equality."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def fingerprint(df: DataFrame, columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the given columns, with the same equality semantics as ``distinct``.

    Grouping by the hash avoids shuffling multi-kilobyte routes. The probability of any collision
    among a trillion distinct rows is about 1e-15.
    """
    fields = [df.schema[name] for name in columns]
    values = [F.col(field.name) for field in fields]
    signatures = [
        _structure_signature(value, field.dataType)
        for value, field in zip(values, fields)
    ]
    content = F.struct(F.xxhash64(*signatures).alias("shape"), *values)
    return F.struct(
        F.xxhash64(F.lit(1), content).alias("high"),
        F.xxhash64(F.lit(2), content).alias("low"),
    )


def _structure_signature(value: Column, data_type: DataType) -> Column:
    """Encode a value's null positions and array lengths, which Spark's hash functions ignore."""
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda element: _structure_signature(element, data_type.elementType)
        )
        return F.struct(F.coalesce(F.array_size(value), F.lit(-1)), elements)
    if isinstance(data_type, StructType):
        return F.struct(
            value.isNull(),
            *(_structure_signature(value[f.name], f.dataType) for f in data_type)
        )
    return value.isNull()
