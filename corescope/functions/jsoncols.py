"""JSON decoding with an explicit outcome per message.

``from_json`` in PERMISSIVE mode never fails the job: a field of the wrong
kind comes back NULL and the raw text lands in the corrupt-record field.
``parse_json_payload`` keeps that field so decoders can tell a message that
is not a JSON object from one whose fields are of the wrong kind.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt"
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_corrupt_field(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def parse_json_payload(value: Column, schema: T.StructType) -> Column:
    """Struct of the fields in ``schema`` plus the corrupt-record field."""
    return F.from_json(value, with_corrupt_field(schema), JSON_OPTIONS)


def not_json_object(value: Column, parsed: Column) -> Column:
    """True when the text is NULL or anything else than one JSON object.

    ``from_json`` stops behind an object's last brace and does not see what
    follows. So the text is read as the only element of a list, and again with an
    element behind it: a bracket in the text would end both lists early. List functions
    allow single quotes, so values flagged corrupt, which are rare, are parsed again
    without looking at fields."""
    n = [F.json_array_length(F.concat(F.lit("["), value, F.lit(end))) for end in ("]", ",0]")]
    one = F.ltrim(value, F.lit(" \t\r\n")).startswith("{") & (n[0] == 1) & (n[1] == 2)
    broken = parsed[CORRUPT_FIELD].isNotNull() & parse_json_payload(value, T.StructType())[CORRUPT_FIELD].isNotNull()
    return ~F.coalesce(one, F.lit(False)) | broken


def is_text(field: Column) -> Column:
    """True when a field parsed as VARIANT, which keeps its JSON kind, is a text."""
    return F.coalesce(F.schema_of_variant(field) == "STRING", F.lit(False))


def as_text(field: Column) -> Column:
    """The text of a field parsed as VARIANT."""
    return F.try_variant_get(field, "$", "string")


def has_bad_field(parsed: Column) -> Column:
    """True when some field of the schema held a value of the wrong kind."""
    return parsed[CORRUPT_FIELD].isNotNull()
