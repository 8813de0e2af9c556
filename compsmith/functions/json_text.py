"""Strict parsing of JSON text of any size into a schema whose leaf fields are strings."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    rtrim,
    struct,
    substr,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_END_SENTINEL = "end of the delivered text"
_MAX_STRING_LENGTH = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _MAX_STRING_LENGTH,
}

# Parsing as StringType makes the string "{}" indistinguishable from the object {} and turns the
# number 1.10 into 1.1. To avoid this, values are tagged first: a string "s" becomes "|s" and a
# number n becomes "n|". Keys are left unchanged.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NEXT_VALUE_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)(?:"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!\s*:))'
_TAGGED_VALUE_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*+:)|(")\|({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN})\|"'


def parse_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a struct or map; null unless it is exactly one well-formed JSON object.

    Syntax errors are rejected but type mismatches are tolerated. Each nesting level is parsed
    separately, so a value of the wrong type becomes null without affecting its siblings. Numbers
    keep their original formatting.
    """
    schema = DataType.fromDDL(data_type)
    tagged = regexp_replace(text, _NEXT_VALUE_PATTERN, '$1"$3|$2"')
    return _bind_once(
        _parse_strict(tagged, _shallow_type(schema)),
        lambda root: _parse_members(root, schema),
    )


def parse_conforming_json(text: Column, data_type: str) -> Column:
    """Like ``parse_json``, but faster when nearly all input fully conforms to the schema.

    Parses directly into ``data_type`` and falls back to ``parse_json`` only on failure. Numbers
    keep their value but not always their original formatting.
    """
    return coalesce(
        _parse_strict(text, DataType.fromDDL(data_type)), parse_json(text, data_type)
    )


def _parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``; null on a syntax error, type mismatch or trailing content.

    Spark silently ignores anything after the first value. To detect trailing content, the text is
    wrapped in an envelope ending in a null and a sentinel, whose positions are then verified.
    """
    envelope_schema = (
        StructType().add("values", ArrayType(data_type)).add("mark", "string")
    )
    parsed = from_json(
        concat(lit('{"values":['), text, lit(f',null],"mark":"{_END_SENTINEL}"}}')),
        envelope_schema.add("amiss", "string"),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "amiss"},
    )

    def extract_single_value(envelope: Column) -> Column:
        values = envelope["values"]
        is_single_value = (array_size(values) == 2) & get(values, 1).isNull()
        return when(
            is_single_value
            & (envelope["mark"] == _END_SENTINEL)
            & envelope["amiss"].isNull(),
            values[0],
        )

    return _bind_once(parsed, extract_single_value)


def _parse_tagged_value(tagged: Column, data_type: DataType) -> Column:
    """Parse one tagged JSON value as ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StringType):
        return (
            when(tagged.startswith("|"), substr(tagged, lit(2)))
            .when(tagged.endswith("|"), rtrim(tagged, lit("|")))
            .otherwise(regexp_replace(tagged, _TAGGED_VALUE_PATTERN, "$1$2$3$4"))
        )
    matches_type = tagged.startswith("[" if isinstance(data_type, ArrayType) else "{")
    if data_type == StructType():
        return when(matches_type, struct())
    container = from_json(tagged, _shallow_type(data_type), _STRICT_JSON_OPTIONS)
    return when(
        matches_type,
        _bind_once(container, lambda members: _parse_members(members, data_type)),
    )


def _shallow_type(data_type: DataType) -> DataType:
    """Return the same container type with its direct members typed as strings."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), StringType())
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    return StructType([StructField(field.name, StringType()) for field in data_type])


def _parse_members(container: Column, data_type: DataType) -> Column:
    """Convert a ``_shallow_type(data_type)`` value to ``data_type`` by parsing each member."""
    if isinstance(data_type, MapType):
        return transform_values(
            container, lambda _, value: _parse_tagged_value(value, data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        return transform(
            container, lambda value: _parse_tagged_value(value, data_type.elementType)
        )
    fields = (
        _parse_tagged_value(container[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(container.isNotNull(), struct(*fields))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
