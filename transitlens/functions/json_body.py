"""Parsing of landed JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

#: Standard JSON only: the parser would take these extensions by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: How deep arrays and objects in place of a text may be nested to keep their own characters.
NESTED = 8
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def _nested_value(levels: int) -> str:
    inner = rf'[^"{{}}\[\]]++|{_STRING}'
    for _ in range(levels):
        value = rf"[{{\[](?:{inner})*+[}}\]]"
        inner = rf'[^"{{}}\[\]]++|{_STRING}|{value}'
    return value


def text_keys(schema: DataType) -> set[str]:
    """The keys that a body schema declares as text, at any depth."""
    if isinstance(schema, ArrayType):
        return text_keys(schema.elementType)
    fields = schema.fields if isinstance(schema, StructType) else []
    return {f.name for f in fields if f.dataType == StringType()}.union(*(text_keys(f.dataType) for f in fields))


def other_than_text(body: Column, keys: set[str]) -> Column:
    """Whether one of ``keys`` has a value that is neither text nor null.

    Such values are looked for first, and only at one of them the key before it.
    """
    return body.rlike(rf'"\s*+:\s*+[^"n\s](?<=(?<!\\)"(?:{"|".join(sorted(keys))})"\s{{0,99}}:\s{{0,99}}.)')


def values_as_text(body: Column, keys: set[str]) -> Column:
    """The body with numbers, arrays and objects under ``keys`` put in quotes,
    so that the parser, which writes numbers anew, gives them as they were sent.

    An unescaped quote can't stand inside a text, so only real keys match.
    Each value is first put between two control characters, which JSON has nowhere.
    """
    value = rf'((?<!\\)"(?:{"|".join(sorted(keys))})"\s*+:\s*+)({_NUMBER}(?=\s*+[,}}])|{_nested_value(NESTED)})'
    parts = F.split(F.regexp_replace(body, value, "$1\x01$2\x02"), "\x01")

    def quoted(part: Column) -> Column:
        own = F.substring_index(part, "\x02", 1)
        for plain, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            own = F.replace(own, F.lit(plain), F.lit(escaped))
        return F.concat(F.lit('"'), own, F.lit('"'), F.substring_index(part, "\x02", -1))

    return F.array_join(F.transform(parts, lambda part: F.when(part.contains("\x02"), quoted(part)).otherwise(part)), "")


def usable_items(body: Column, schema: ArrayType) -> Column:
    """The elements of a body that is a JSON array of objects (possibly
    empty); NULL for anything else.  ``schema`` declares the keys to read;
    the parser skips all others.  Other values than text under a text key
    come out as the characters that were sent; only bodies that have such
    values are parsed twice.
    """
    keys = text_keys(schema)
    if not keys:
        return _items(body, schema)
    # Quotes would hide what is wrong inside a value, so the body's own text decides whether it is usable.
    odd = other_than_text(body, keys)
    usable = _items(body, ArrayType(StructType([]))).isNotNull()
    return _items(F.when(~odd, body).when(usable, values_as_text(body, keys)), schema)


def _items(body: Column, schema: ArrayType) -> Column:
    """The parse behind :func:`usable_items`.

    The parser ignores what follows a complete value, so the body is parsed
    as the first of two elements of an outer array: text after its array
    changes the number of elements or breaks the syntax.  The parse is bound
    to a lambda variable, so it stands in the plan once.
    """
    outer = F.from_json(F.concat(F.lit("["), body, F.lit(",[]]")), ArrayType(schema), STRICT)
    whole = F.transform(
        F.array(outer),
        lambda o: F.when(
            (F.size(o) == 2) & (F.size(o[1]) == 0) & ~F.exists(o[0], lambda item: item.isNull()), o[0]
        ),
    )
    return whole[0]
