"""JSON predicates that tell an absent key from a null value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(col: Column) -> Column:
    """True when the whole text is one JSON object (surrounding whitespace allowed).

    The text is read as the first of two list elements.  The second is the text's own hash, which
    no text holds: it is found in its place only if the first element ends where the text does.
    """
    mark = F.xxhash64(col).cast("string")
    parts = F.from_json(F.concat(F.lit("["), col, F.lit(","), mark, F.lit("]")), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(col.rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == mark), F.lit(False))


def has_top_level_key(col: Column, key: str) -> Column:
    """True when the object's top level has ``key``, whatever its value (null included)."""
    return F.coalesce(F.array_contains(F.json_object_keys(col), key), F.lit(False))
