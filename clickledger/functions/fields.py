"""Column expressions for parsing delimited lines into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Missing-value tokens found in spreadsheet and DataFrame exports.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER = r"\A[+-]?[0-9]++\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"\A{_MANTISSA}(?:[eE][+-]?[0-9]++)?\z"
_SHORT_EXPONENT = rf"\A{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?\z"
_DATE_OR_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that predicate pushdown can't inline it into every filter."""
    return F.explode(F.array(value))


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into an array of unquoted fields.

    A field may be double-quoted, with inner quotes doubled; backslashes are literal. Unlike ``from_csv``,
    this preserves the field count, so records with missing or extra fields can be detected.
    """
    if len(separator) != 1 or separator.isalnum() or separator == '"':
        raise ValueError(f"not a usable separator: {separator!r}")
    escaped = "\\" + separator
    field_pattern = f"({_QUOTED_FIELD}|[^{escaped}]*+){escaped}"
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_fields, _unquote)).otherwise(
        F.split(line, escaped)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.endswith('"') & (field != '"'), unquoted
    ).otherwise(field)


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def is_number(text: Column) -> Column:
    """Return whether the text is digits with an optional sign, fraction and exponent."""
    return text.rlike(_NUMBER)


def narrowest_type(text: Column) -> Column:
    """Infer the narrowest type for the text: ``bigint``, ``double`` or ``string``; null for null input."""
    fits_64_bits = (F.length(text) < 19) | text.try_cast("long").isNotNull()
    return (
        F.when(text.rlike(_INTEGER) & fits_64_bits, "bigint")
        .when(is_number(text), "double")
        .when(text.isNotNull(), "string")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is malformed, an invalid date or out of range.

    Fractional numbers and dates have their format validated first, because Spark's casts also accept
    ``1d``, ``inf`` or a bare year.
    """
    if isinstance(data_type, (StringType, IntegralType)):
        return text.try_cast(data_type)
    if isinstance(data_type, DecimalType):
        # Rescaling by an exponent in the millions takes hours, so cast to double first to detect zero or overflow.
        magnitude = F.when(is_number(text), F.abs(text.try_cast("double")))
        safe_text = (
            F.when(text.rlike(_SHORT_EXPONENT), text)
            .when(magnitude == 0, "0")
            .when(magnitude < float("inf"), text)
        )
        return safe_text.try_cast(data_type)
    if isinstance(data_type, FractionalType):
        number = F.when(is_number(text), text.try_cast(data_type))
        return F.when(F.abs(number) < float("inf"), number)
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return F.when(text.rlike(_DATE_OR_TIME), text.try_cast("timestamp_ntz")).cast(
            data_type
        )
    raise TypeError(f"delimited files can't hold {data_type.simpleString()} columns")
