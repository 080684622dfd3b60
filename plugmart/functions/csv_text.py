"""Split CSV text into lines and fields (RFC 4180).

Spark's CSV reader applies one header to all files and pads or truncates rows to match. Each sales file has
its own header, and rows with the wrong field count must be detected, so the files are parsed as text instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_LINE = r'(?:"[^"]*+"|[^"\r\n]++)++'
_WELL_FORMED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"


def csv_lines(content: Column | str) -> Column:
    """Split CSV text into non-empty lines, preserving quoted line breaks. Return null if quoting is malformed."""
    return F.when(
        F.rlike(content, F.lit(_WELL_FORMED)),
        F.regexp_extract_all(content, F.lit(_LINE), 0),
    )


def csv_fields(line: Column) -> Column:
    """Split a line from ``csv_lines`` into fields, unquoted but not trimmed."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
