"""Lists of records in a compact form, for the way through a shuffle, and short marks to tell nested values apart.

Spark shuffles a list of records, such as a timetable's departures, with every field name's slot and every repeated text
of every record. Field by field and compressed, the same list takes less than a third.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PLAIN = (T.StringType, T.LongType, T.IntegerType, T.BooleanType)


@F.pandas_udf(T.BinaryType())
def _compress(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text.encode(), 1), na_action="ignore")


@F.pandas_udf(T.StringType())
def _decompress(packed: pd.Series) -> pd.Series:
    return packed.map(lambda data: zlib.decompress(data).decode(), na_action="ignore")


def _is_records(kind: T.DataType) -> bool:
    """Whether a column holds lists of records of texts, whole numbers and truth values only."""
    return (
        isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType)
        and all(isinstance(f.dataType, _PLAIN) for f in kind.elementType)
    )


def pack_records(df: DataFrame) -> DataFrame:
    """``df`` with each list of records as one compressed value; :func:`unpack_records` restores it exactly."""
    packed = {}
    for column in df.schema:
        if _is_records(column.dataType):
            records, fields = F.col(column.name), column.dataType.elementType.fieldNames()
            # Which records are null is told only where one is.
            nulls = F.when(F.exists(records, F.isnull), F.transform(records, F.isnull))
            lists = F.struct(*[records[f].alias(f) for f in fields], nulls.alias("_nulls"))
            packed[column.name] = _compress(F.when(records.isNotNull(), F.to_json(lists)))
    return df.withColumns(packed) if packed else df


def unpack_records(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Restore the lists of records that ``schema`` names, after :func:`pack_records`."""
    lists, records = {}, {}
    for column in schema:
        if _is_records(column.dataType):
            fields = column.dataType.elementType.fields
            parts = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields]
            parts.append(T.StructField("_nulls", T.ArrayType(T.BooleanType())))
            lists[column.name] = F.from_json(_decompress(column.name), T.StructType(parts))
            held = F.col(column.name)
            whole = F.arrays_zip(*[held[f.name] for f in fields])
            some = F.zip_with(whole, held["_nulls"], lambda record, null: F.when(~null, record))
            records[column.name] = F.when(held["_nulls"].isNull(), whole).otherwise(some)
    return df.withColumns(lists).withColumns(records) if lists else df


def mark(df: DataFrame, name: str) -> Column:
    """A short value that is equal for equal values of a column: the SHA-256 of a list or record, other values as they are."""
    if not isinstance(df.schema[name].dataType, (T.ArrayType, T.StructType)):
        return F.col(name)
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(name, exact), 256))
