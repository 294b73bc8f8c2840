"""Value cleaning columns: non-finite floats and keyword values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYWORD_IGNORE_ABOVE = 256


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(col) -> Column:
    """NaN, +Inf and -Inf to NULL; finite values and NULL unchanged."""
    c = _col(col)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def _sanitize(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return finite_or_null(c).cast(dtype)
    if isinstance(dtype, T.StructType):
        out = c
        for f in dtype.fields:
            if _has_float(f.dataType):
                out = out.withField(f.name, _sanitize(c.getField(f.name), f.dataType))
        return F.when(c.isNull(), F.lit(None).cast(dtype)).otherwise(out)
    if isinstance(dtype, T.ArrayType) and _has_float(dtype.elementType):
        return F.transform(c, lambda e: _sanitize(e, dtype.elementType))
    return c


def _has_float(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_float(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_float(dtype.elementType)
    return False


def sanitize_non_finite(df: DataFrame) -> DataFrame:
    """NaN and infinities to NULL in every float field, recursing into records and lists."""
    cols = []
    for f in df.schema.fields:
        if _has_float(f.dataType):
            cols.append(_sanitize(F.col(f.name), f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def keyword_value(col, ignore_above: int = KEYWORD_IGNORE_ABOVE) -> Column:
    """The whole string as a grouping key; longer values are left out (NULL), not cut."""
    c = _col(col)
    return F.when(F.char_length(c) <= ignore_above, c)
