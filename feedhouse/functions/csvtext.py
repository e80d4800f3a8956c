"""Delimited-text rendering as Spark column expressions.

Rendering happens column by column inside the JVM, so an export is a plain
projection: nulls become empty fields, a field holding the delimiter, a quote,
CR or LF is quoted with inner quotes doubled, decimals keep their scale in
plain notation and timestamps are written ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def quote_field(text: Column, sep: str = ",") -> Column:
    """Quote text that holds the separator, a quote, CR or LF."""
    needs = text.contains(sep) | text.contains('"') | text.contains("\r") | text.contains("\n")
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(text)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Render one value as text without quoting; null stays null."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, T.DecimalType):
        return c.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.cast("string")
    return c.cast("string")


def csv_field(c: Column, dtype: T.DataType, sep: str = ",") -> Column:
    return F.coalesce(quote_field(value_text(c, dtype), sep), F.lit(""))


def csv_line(df: DataFrame, columns=None, sep: str = ",") -> Column:
    """One delimited line per row over ``columns`` (default: all, in order)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns or list(fields)
    return F.concat_ws(sep, *[csv_field(F.col(f"`{n}`"), fields[n], sep) for n in names])


def header_line(columns, sep: str = ",") -> str:
    """Header of column names with quote characters removed, quoted as needed."""
    out = []
    for name in columns:
        name = name.replace('"', "").replace("'", "")
        if sep in name or "\r" in name or "\n" in name:
            name = f'"{name}"'
        out.append(name)
    return sep.join(out)
