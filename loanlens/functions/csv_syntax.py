"""Column expressions for parsing and formatting CSV text.

* Fields are comma-delimited; LF, CR or CRLF terminates a record; empty lines are skipped.
* A field that starts with a quote extends to the closing quote, and a doubled quote is an escaped
  quote. Text after the closing quote is appended. Other quotes and backslashes are literal.
* An unclosed quote causes the rest of the text to be parsed as a single record.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive and atomic groups prevent backtracking, so matching takes linear time and constant
# stack space for any field length. The inner character classes use greedy quantifiers because Java
# has an optimized loop only for those.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_FIELD_PATTERN = rf'(?>(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,\r\n]*)'
_RECORD_PATTERN = rf'(?:[^"\r\n]+|(?<![^,\r\n])"{_QUOTED_CONTENT_PATTERN}"?|")++'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:{_FIELD_PATTERN}[,\r\n])*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_QUOTED_PARTS_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def strip_bom(text: Column) -> Column:
    """Remove a leading byte order mark (U+FEFF)."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


def extract_records(text: Column) -> Column:
    """Split CSV text into an array of raw records."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def extract_first_record(text: Column) -> Column:
    """Return the first raw record in CSV text, or null if there is none."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def ends_inside_quotes(text: Column) -> Column:
    """Return whether text that starts at a record boundary ends inside a quoted field."""
    return text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)


def _unquote_field(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_PARTS_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_PARTS_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def parse_fields(record: Column) -> Column:
    """Parse a record into an array of fields, or return null if it has an unclosed quote."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        ~ends_inside_quotes(record), transform(raw_fields, _unquote_field)
    )


def format_quoted_record(fields: Column) -> Column:
    """Serialize an array of fields as a CSV record with every field quoted."""
    quote = lit('"')
    escaped_fields = transform(fields, lambda field: replace(field, quote, lit('""')))
    return concat(quote, array_join(escaped_fields, '","'), quote)
