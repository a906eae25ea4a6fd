"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one schema by position to all files, but each price file has its own
header. The patterns are possessive, so matching takes linear time and constant stack space on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Quoting begins only at the start of a field. Within quotes, commas and line endings are literal and "" escapes a quote.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")){_UNQUOTED_TEXT}'
_LINE_END = r"(?:\r?\n|\z)"
# Most lines have no quotes, so the first alternative is a fast path that matches them without parsing fields.
_RECORD = rf'(?>[^"\r\n]++(?={_LINE_END})|(?!{_LINE_END}){_FIELD}(?:,{_FIELD})*+)'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column) -> Column:
    """Split the text into an array of records. Lines end in LF or CRLF, and empty lines are skipped."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_record_chunks(text: Column, chunk_size: int) -> Column:
    """Split the text into chunks of up to ``chunk_size`` records. All but the first start with a line ending."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?:(?:\r?\n)*+{_RECORD}){{1,{chunk_size}}}+"), 0
    )


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is unchanged.

    A doubled quote is parsed as two adjacent quoted segments, with one quote kept between them.
    """
    unquoted = F.regexp_replace(field, r'\G"([^"]*+)(?:(")(?=")|"|\z)', "$1$2")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def is_well_formed(text: Column, n_columns: Column) -> Column:
    """Check that every quote is closed and no record has more than ``n_columns`` fields."""
    unquoted_line = r'[^,"\n]*+(?:,[^,"\n]*+){0,%1$d}+\n'
    any_line = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,%1$d}}+{_LINE_END}"
    return F.regexp_like(
        text, F.format_string(rf"\A(?:{unquoted_line}|{any_line})*+\z", n_columns - 1)
    )
