"""Parsing delivered delimited text into typed columns with Spark expressions.

The feeds follow the plain text convention of the source system: fields are split at every
comma, quotes are ordinary characters, ``\\N`` or an empty field is NULL, and a value that does
not fit its column's type becomes NULL without dropping the row. Every rule is a built-in
expression (regular expressions and ``try_*`` casts), so parsing runs in generated JVM code on
the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The text that stands for NULL in a delivered file.
NULL_TOKEN = "\\N"

INT_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"

# One field of a quoted line: a double-quoted run up to the next quote followed by a comma or
# the line end, or else everything up to the next comma. The line is prefixed with a comma so
# every field, even an empty one, is matched together with the comma before it.
QUOTED_FIELD_PATTERN = r'(?s),("(.*?)"(?=,|$)|[^,]*)'


def strip_line_end(line: str | Column) -> Column:
    """Drop one trailing carriage return left by CRLF files."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def split_plain(line: Column) -> Column:
    """Split at every comma, keeping empty and trailing fields."""
    return F.split(line, ",", -1)


def split_quoted(line: Column) -> Column:
    """Split ordinary quoted CSV: quoted fields keep their commas, doubled quotes stand for one."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(QUOTED_FIELD_PATTERN), 1)
    return F.transform(fields, _unquote)


def _unquote(f: Column) -> Column:
    """Remove the enclosing quotes of a quoted field and undouble the quotes inside it."""
    inner = F.regexp_extract(f, r'(?s)^"(.*)"$', 1)
    return F.when(f.rlike(r'(?s)^"(.*)"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def null_field(f: Column) -> Column:
    """A text field, NULL when it is empty or ``\\N``."""
    return F.when((f == "") | (f == NULL_TOKEN), F.lit(None).cast("string")).otherwise(f)


def field(fields: Column, position: int) -> Column:
    """The 1-based field of a split line as text; NULL when missing, empty or ``\\N``."""
    return null_field(F.try_element_at(fields, F.lit(position)))


def parse_int(text: Column) -> Column:
    """Optional sign and digits within 32 bits; anything else (spaces included) is NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """A decimal number with optional exponent, surrounding spaces allowed; 'NaN' is NaN."""
    t = F.trim(text)
    return (F.when(t == "NaN", F.lit(float("nan")))
            .when(t.rlike(DOUBLE_PATTERN), t.try_cast("double")))


def parse_date(text: Column) -> Column:
    """year-month-day with 1- or 2-digit month and day, a real calendar day; spaces allowed."""
    t = F.trim(text)
    y = F.regexp_extract(t, DATE_PATTERN, 1)
    m = F.lpad(F.regexp_extract(t, DATE_PATTERN, 2), 2, "0")
    d = F.lpad(F.regexp_extract(t, DATE_PATTERN, 3), 2, "0")
    return F.when(t.rlike(DATE_PATTERN),
                  F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def typed(text: Column, data_type: T.DataType) -> Column:
    """Convert one NULL-normalised text field to a column type of the raw schemas."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.IntegerType):
        return parse_int(text)
    if isinstance(data_type, T.DoubleType):
        return parse_double(text)
    if isinstance(data_type, T.DateType):
        return parse_date(text)
    raise TypeError(f"no text parser for {data_type}")


def typed_sql(name: str, data_type: T.DataType) -> str:
    """The rules of :func:`typed` as SQL text, for views over a table whose columns are all text."""
    field = f"NULLIF(`{name}`, '')"
    # Character classes keep the patterns free of backslashes, which SQL text would need twice.
    pattern = lambda p: "'" + p.replace(r"\.", "[.]") + "'"
    if isinstance(data_type, T.StringType):
        return field
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN {field} RLIKE {pattern(INT_PATTERN)} THEN TRY_CAST({field} AS INT) END"
    trimmed = f"TRIM({field})"
    if isinstance(data_type, T.DoubleType):
        return (f"CASE WHEN {trimmed} = 'NaN' THEN DOUBLE('NaN') WHEN {trimmed} RLIKE {pattern(DOUBLE_PATTERN)} "
                f"THEN TRY_CAST({trimmed} AS DOUBLE) END")
    if isinstance(data_type, T.DateType):
        return f"CASE WHEN {trimmed} RLIKE {pattern(DATE_PATTERN)} THEN TRY_TO_DATE({trimmed}, 'yyyy-M-d') END"
    raise TypeError(f"no text parser for {data_type}")


def typed_columns(fields: Column, schema: T.StructType) -> list[Column]:
    """Field i of a split line, typed and named as column i of the schema."""
    return [typed(field(fields, i + 1), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
