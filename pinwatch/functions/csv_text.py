"""Expressions for parsing CSV text whose schema is known only from its header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches a field and its trailing comma. Possessive quantifiers prevent a stack overflow on long
# quoted fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def split_lines(text: Column) -> Column:
    """Split text into non-empty lines on LF or CRLF, stripping any leading byte-order mark."""
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    return array_remove(split(content, r"\r?\n"), "")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes, leaving the quotes in place."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    is_quoted = field.like('"%"')
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
