"""Column expressions that parse CSV text into fields and typed values in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are treated as null.
MISSING_MARKERS = ("", "NA", "NaN")

# Patterns that a value must match before it is cast. Spark's casts alone also accept padded text,
# partial dates and words such as "yes".
_VALUE_PATTERNS = {
    "date": r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z",
    "int": r"\A(-?[0-9]+)(?:\.0)?\z",
    "bigint": r"\A(-?[0-9]+)(?:\.0)?\z",
    "boolean": r"(?i)\A(true|false)\z",
}

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = r'(?:[^"\r\n]++|"[^"]*+(?:"|\z))++'
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, stripping any leading byte-order mark."""
    return F.split(F.regexp_replace(content, _BYTE_ORDER_MARK, ""), _LINE_END)


def split_records(content: Column) -> Column:
    """Split file content into non-empty records, allowing line breaks inside quotes."""
    return F.regexp_extract_all(
        F.regexp_replace(content, _BYTE_ORDER_MARK, ""), F.lit(_RECORD), 0
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1
    )
    is_well_formed = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(*MISSING_MARKERS), text)


def try_parse(text: Column, data_type: str) -> Column:
    """Parse text as the SQL type `data_type`, returning null for invalid values."""
    if data_type in _VALUE_PATTERNS:
        text = F.regexp_extract(text, _VALUE_PATTERNS[data_type], 1)
    return text.try_cast(data_type)


def parse_or_fail(column: str, data_type: str) -> Column:
    """Parse a text column as `data_type`. Missing values become null and invalid ones raise."""
    text = null_if_missing(F.col(column))
    message = F.concat(F.lit(f"invalid {data_type} in column {column}: "), text)
    return F.when(
        text.isNotNull(), F.coalesce(try_parse(text, data_type), F.raise_error(message))
    )
