"""Strict base64 decoding, line-ending cleanup and CSV parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"

# CSV as in RFC 4180. A quote opens a quoted field only at the start of the field. Possessive
# quantifiers avoid backtracking and deep recursion on long input.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD_PATTERN = rf"(?!\r?\n|\z){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def decode_base64(text: Column) -> Column:
    """Decode standard, padded base64 to bytes. Invalid characters or padding yield null."""
    return F.when(
        (F.octet_length(text) % 4 == 0) & text.rlike(_BASE64_PATTERN), F.unbase64(text)
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left when CRLF text is split on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def csv_record_count(content: Column) -> Column:
    """Count the records in CSV text, including the header and skipping empty lines."""
    return F.regexp_count(content, F.lit(_CSV_RECORD_PATTERN))


def csv_records(content: Column) -> Column:
    """Split CSV text into raw records, including the header and skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(_CSV_RECORD_PATTERN), 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return F.transform(fields, _unquote)


def csv_header(content: Column) -> Column:
    """Return the unquoted fields of the first CSV record, or an empty array if there is none."""
    record = F.regexp_extract(content, _CSV_RECORD_PATTERN, 0)
    return F.when(record == "", F.array().cast("array<string>")).otherwise(
        csv_fields(record)
    )


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, r'\A"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
    ).otherwise(field)
