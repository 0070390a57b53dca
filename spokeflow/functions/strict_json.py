"""Strict, typed access to JSON objects stored in a string column.

Spark's JSON functions are lenient in two ways that would let invalid input through: they ignore
trailing content after the first value, and they coerce values of any type to strings.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.columns import with_pushdown_barrier
from spokeflow.functions.numbers import parse_integer

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_broken",
}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NON_STRING_PATTERN = r'\A(?:[\[{"]|(?:true|false|-?[0-9][0-9.eE+-]*)\z)'


class FlatJsonObject:
    """Accessor for the top-level fields of a JSON object, optimized for high-volume input.

    Fields are first parsed as strings, which is more than twice as fast as parsing variants.
    A field is reparsed only when its type is ambiguous, as with ``12`` and ``"12"``.

    Select ``FlatJsonObject.parse(text, names)`` as a column, then wrap that column in this class.
    """

    def __init__(self, text: Column, parsed: Column):
        self._text = text
        self._parsed = parsed

    @staticmethod
    def parse(text: Column, names: Sequence[str]) -> Column:
        """Parse the named fields in one pass. For duplicate keys, the last value is used."""
        fields_ddl = ", ".join(f"`{name}`: string" for name in names)
        schema = f"items array<struct<{fields_ddl}, _seal: bigint>>, _broken string"
        wrapped = F.concat(F.lit('{"items":'), _wrap_with_checksum(text), F.lit("}"))
        return with_pushdown_barrier(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))

    def is_valid(self) -> Column:
        """Return whether the text is exactly one valid JSON object. If not, fields are undefined."""
        checksum_matches = F.get(self._parsed["items"], 1)["_seal"].eqNullSafe(
            F.xxhash64(self._text)
        )
        return (
            checksum_matches
            & self._members().isNotNull()
            & self._parsed["_broken"].isNull()
        )

    def text(self, name: str) -> Column:
        """Return a field of any type as text, leaving format validation to the caller."""
        return self._members()[name]

    def string(self, name: str) -> Column:
        """Return a field if it is a JSON string, otherwise null."""
        value = self.text(name)
        is_string = F.schema_of_variant(self._variant(name)) == "STRING"
        return F.when(~value.rlike(_NON_STRING_PATTERN), value).when(
            value.isNotNull() & is_string, value
        )

    def integer(self, name: str) -> Column:
        """Coerce a field to an integer.

        Numbers are truncated toward zero, booleans become 1 or 0, and integer strings are parsed.
        Anything else yields null.
        """
        value = self._variant(name)
        coerced = F.when(F.schema_of_variant(value) != "STRING", value.try_cast("long"))
        return F.coalesce(parse_integer(self.text(name)), coerced)

    def exact_integer(self, name: str) -> Column:
        """Return a field if it is a JSON integer that fits in 64 bits, otherwise null."""
        return _cast_if_type_matches(self._variant(name), "bigint")

    def objects(self, name: str, fields: Sequence[str]) -> Column:
        """Parse an array field into structs of ``fields``. Missing or non-string values are null."""
        value = self.text(name)
        array_json = F.when(value.startswith("[") & self.string(name).isNull(), value)
        schema = ", ".join(f"`{field}` variant" for field in fields)

        def extract_string_fields(element: Column, masked_element: Column) -> Column:
            parsed = F.from_json(
                F.when(masked_element.startswith("{"), element),
                schema,
                _STRICT_JSON_OPTIONS,
            )
            return F.struct(
                *(
                    _cast_if_type_matches(parsed[field], "string").alias(field)
                    for field in fields
                )
            )

        # Mask string contents so a string element cannot be mistaken for an object.
        masked_elements = F.from_json(
            F.regexp_replace(array_json, _STRING_PATTERN, '""'), "array<string>"
        )
        return F.zip_with(
            F.from_json(array_json, "array<string>"),
            masked_elements,
            extract_string_fields,
        )

    def _members(self) -> Column:
        return F.get(self._parsed["items"], 0)

    def _variant(self, name: str) -> Column:
        return F.from_json(self._text, f"`{name}` variant", _STRICT_JSON_OPTIONS)[name]


def _cast_if_type_matches(variant: Column, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(variant) == data_type.upper(), variant.try_cast(data_type)
    )


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text and its checksum in a JSON array.

    The checksum is the second element only if the text is exactly one JSON value. Because it is a
    hash of the text itself, the input cannot spoof it.
    """
    checksum = F.xxhash64(text).cast("string")
    return F.concat(F.lit("["), text, F.lit(',{"_seal":'), checksum, F.lit("}]"))
