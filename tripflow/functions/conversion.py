"""Conversion of raw source values to raw-layer types.

Source files carry codes as text ("1", "1.0", "CSH") or as numbers, depending on
the file.  A value converts when, after trimming surrounding spaces, it reads as
a finite decimal number; integer targets round half away from zero and must fit
a bigint.  A non-null value that does not convert is a *failure*: the raw layer
drops such rows and the quarantine keeps them, so conversion returns both the
typed value and a flag.

Everything here is a plain Catalyst expression, so conversion stays inside
whole-stage codegen and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal notation with an optional exponent; no NaN, infinity or suffixes.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_WIDE_INTEGER = T.DecimalType(38, 0)


def _numeric_text(col: Column) -> Column:
    """Trimmed text when it reads as a decimal number, otherwise null."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed)


def to_bigint(col: Column, source_type: T.DataType) -> Column:
    """Convert a source value to bigint, rounding half away from zero.

    Text goes through ``decimal(38,0)``, whose cast rounds half up on the
    magnitude; fractional numbers do the same after a finiteness check.  Values
    outside the bigint range become null.
    """
    if isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast(T.LongType())
    if isinstance(source_type, T.StringType):
        # Plain integers parse directly; only other text takes the slower
        # decimal route, which also rounds fractions half away from zero.  The
        # text is tested first, as a cast also skips tabs and line ends.
        text = _numeric_text(col)
        return F.coalesce(text.try_cast(T.LongType()), text.try_cast(_WIDE_INTEGER).try_cast(T.LongType()))
    elif isinstance(source_type, (T.FloatType, T.DoubleType)):
        wide = F.when(~F.isnan(col) & (F.abs(col) < F.lit(float("inf"))), col).try_cast(
            _WIDE_INTEGER
        )
    elif isinstance(source_type, T.DecimalType):
        wide = col.try_cast(_WIDE_INTEGER)
    elif isinstance(source_type, T.BooleanType):
        return col.cast(T.LongType())
    else:
        return col.try_cast(T.StringType()).try_cast(_WIDE_INTEGER).try_cast(T.LongType())
    return wide.try_cast(T.LongType())


def to_double(col: Column, source_type: T.DataType) -> Column:
    """Convert a source value to double; text must be a finite decimal number."""
    if isinstance(source_type, T.NumericType):
        return col.cast(T.DoubleType())
    text = col if isinstance(source_type, T.StringType) else col.try_cast(T.StringType())
    value = _numeric_text(text).try_cast(T.DoubleType())
    return F.when(F.abs(value) < float("inf"), value)


def to_timestamp_ntz(col: Column, source_type: T.DataType) -> Column:
    """Convert a source value to a zone-less timestamp."""
    if isinstance(source_type, T.TimestampNTZType):
        return col
    if isinstance(source_type, T.TimestampType):
        # Wall-clock reading in the session zone, which is what the file meant.
        return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if isinstance(source_type, T.DateType):
        return col.cast(T.TimestampNTZType())
    return F.trim(col.try_cast(T.StringType())).try_cast(T.TimestampNTZType())


def to_string(col: Column, source_type: T.DataType) -> Column:
    """Convert a source value to text; text passes through untouched."""
    if isinstance(source_type, T.StringType):
        return col
    return col.cast(T.StringType())


def convert(col: Column, source_type: T.DataType, target_type: T.DataType) -> Column:
    """Convert ``col`` of ``source_type`` to ``target_type``; null when it can't."""
    if isinstance(target_type, T.LongType):
        return to_bigint(col, source_type)
    if isinstance(target_type, T.DoubleType):
        return to_double(col, source_type)
    if isinstance(target_type, T.TimestampNTZType):
        return to_timestamp_ntz(col, source_type)
    if isinstance(target_type, T.StringType):
        return to_string(col, source_type)
    return col.try_cast(target_type)


def can_fail(source_type: T.DataType, target_type: T.DataType) -> bool:
    """False when every value of ``source_type`` converts (same type or a widening)."""
    if source_type == target_type:
        return False
    if isinstance(target_type, T.LongType):
        return not isinstance(source_type, (T.ByteType, T.ShortType, T.IntegerType, T.BooleanType))
    if isinstance(target_type, T.DoubleType):
        return not isinstance(source_type, T.NumericType)
    if isinstance(target_type, T.StringType):
        return False
    return not (isinstance(target_type, T.TimestampNTZType) and isinstance(source_type, (T.TimestampType, T.DateType)))


def failed(source: Column, converted: Column) -> Column:
    """True when a present source value did not survive conversion."""
    return source.isNotNull() & converted.isNull()


def names_where(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in the given order.

    Built with ``concat_ws`` and ``split`` rather than a lambda filter, so the
    expression stays inside whole-stage code generation.  Names must not
    contain commas.
    """
    if not flags:
        return F.array().cast("array<string>")
    joined = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags])
    return F.when(joined == "", F.array().cast("array<string>")).otherwise(F.split(joined, ","))
