"""Tag handling: visibility, and parsing the export's flat JSON tag objects.

An export row carries its tags as JSON text. A valid value is '' or an object
whose members are strings, numbers, booleans or null, with names unique when
folded and at most 442 characters long. Parsing keeps member order, turns null
into '', numbers and booleans into their JSON text, and cuts values to 256
characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costcube.functions.keys import fold
from costcube.schema import TAG_NAME_WIDTH, TAG_TYPE, TAG_VALUE_WIDTH

# Tag names with these prefixes (in any case) are system tags hidden from reports.
HIDDEN_TAG_PREFIXES = ("hidden-", "link:")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_visible_tag(name) -> Column:
    """True unless the name starts with a hidden prefix, ignoring case."""
    lowered = F.lower(_col(name))
    hidden = None
    for prefix in HIDDEN_TAG_PREFIXES:
        cond = lowered.startswith(prefix)
        hidden = cond if hidden is None else (hidden | cond)
    return ~hidden


# JSON text of a string, of a value other than an object or array, and of an object of such members.
# The possessive quantifiers (++ and *+) keep long values from being matched again.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1F]*+)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_WHITE = r"[ \t\r\n]*+"
_MEMBER = f"({_STRING}){_WHITE}:{_WHITE}({_STRING}|{_NUMBER}|true|false|null)"
_FLAT = rf"\A{_WHITE}\{{{_WHITE}(?:{_MEMBER}{_WHITE}(?:,{_WHITE}{_MEMBER}{_WHITE})*+)?\}}{_WHITE}\z"


def _unquoted(strings: Column) -> Column:
    """The texts of JSON strings, read as one JSON array."""
    return F.from_json(F.concat(F.lit("["), F.array_join(strings, ","), F.lit("]")), "array<string>")


def with_parsed_tags(df: DataFrame, text: str, prefix: str = "_tag_") -> DataFrame:
    """Add parsed tag columns for the JSON text column ``text``.

    Adds ``{prefix}pairs`` (array of name/value structs, empty for '' or
    '{}') and the flags ``{prefix}malformed``, ``{prefix}nested``,
    ``{prefix}duplicate_name`` and ``{prefix}long_name``. Text is malformed unless the
    whole of it is one JSON object; numbers keep their digits as written.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    flat = raw.rlike(_FLAT)
    found = lambda group: F.when(flat, F.regexp_extract_all(raw, F.lit(_MEMBER), F.lit(group))).otherwise(F.array().cast("array<string>"))
    kind = F.schema_of_variant(F.try_parse_json(raw))
    parsed = df.withColumns(
        {
            f"{prefix}flat": flat | (raw == ""),
            f"{prefix}nested": F.coalesce(~flat & kind.startswith("OBJECT") & raw.rlike(r"\}\s*\z"), F.lit(False)),
            f"{prefix}names": _unquoted(found(1)),
            f"{prefix}values": F.transform(found(2), lambda v: F.when(v == "null", F.lit('""')).when(v.startswith('"'), v).otherwise(F.concat(F.lit('"'), v, F.lit('"')))),
        }
    )
    names = F.col(f"{prefix}names")
    pairs = F.transform(
        F.arrays_zip(names.alias("name"), _unquoted(F.col(f"{prefix}values")).alias("value")),
        lambda e: F.struct(e["name"].alias("name"), F.substring(e["value"], 1, TAG_VALUE_WIDTH).alias("value")),
    )
    flagged = parsed.withColumns(
        {
            f"{prefix}pairs": pairs.cast(TAG_TYPE),
            f"{prefix}malformed": ~F.col(f"{prefix}flat") & ~F.col(f"{prefix}nested"),
            f"{prefix}duplicate_name": F.size(F.array_distinct(F.transform(names, lambda k: fold(k)))) < F.size(names),
            f"{prefix}long_name": F.exists(names, lambda k: F.length(k) > TAG_NAME_WIDTH),
        }
    )
    return flagged.drop(f"{prefix}flat", f"{prefix}names", f"{prefix}values")
