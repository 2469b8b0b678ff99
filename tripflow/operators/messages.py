"""Message bodies on the ride topic: decode, encode and normalise.

A body is either a UTF-8 JSON object, or -- the legacy form -- a JSON
*string* whose text is a Python dict literal: single quotes, tuples for the
points and ``Decimal('x')`` for each number.  Both decode to the same row.
All work stays in JVM expressions (``from_json``, regex, ``to_json``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.times import iso_text
from tripflow.schemas import BODY_SCHEMA, COORD, PARTY_FIELDS, TRIP_FIELDS

_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowBackslashEscapingAnyCharacter": "true"}


def body_text(value: Column) -> Column:
    """The body as text, null when it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


# A decimal number, a Python string literal in either quote style, or a run of other text.
# Possessive quantifiers keep the match of a long string from using up the stack.
_LEGACY_TOKEN = r"""(Decimal\('[^']*+'\)|'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?:(?!Decimal\(')[^'"])++)"""
# An escape inside a string literal, or the text up to the next one.
_LEGACY_PIECE = r"(\\x[0-9a-fA-F]{2}|\\U[0-9a-fA-F]{8}|\\.|[^\\]++)"


def _json_string(literal: Column) -> Column:
    """A Python string literal as a JSON string with the same text."""
    inner = literal.substr(F.lit(2), F.length(literal) - 2)

    def piece(p: Column) -> Column:
        return (F.when(~F.startswith(p, F.lit("\\")), F.replace(p, F.lit('"'), F.lit('\\"')))
                .when(p == "\\'", F.lit("'"))
                .when(F.startswith(p, F.lit("\\x")), F.concat(F.lit("\\u00"), F.substring(p, 3, 2)))
                .when(F.startswith(p, F.lit("\\U")), F.decode(F.unhex(F.substring(p, 3, 8)), "UTF-32"))
                .otherwise(p))

    escaped = F.array_join(F.transform(F.regexp_extract_all(inner, F.lit(_LEGACY_PIECE), 1), piece), "")
    plain = F.replace(inner, F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), F.when(F.contains(inner, F.lit("\\")), escaped).otherwise(plain), F.lit('"'))


def legacy_to_json(text: Column) -> Column:
    """Legacy text as strict JSON with the original number digits kept.

    The text is split into numbers, string literals and the code between
    them. Strings keep their text whatever it looks like; Python's escapes
    become those of JSON. Only the code is rewritten: tuples to arrays,
    ``None``, ``True`` and ``False`` to JSON, spaces around separators dropped.
    """
    def convert(t: Column) -> Column:
        code = F.translate(t, "()", "[]")
        code = F.regexp_replace(code, r"\bNone\b", "null")
        code = F.regexp_replace(code, r"\bTrue\b", "true")
        code = F.regexp_replace(code, r"\bFalse\b", "false")
        code = F.regexp_replace(code, r"\s*([:,\[\]{}])\s*", "$1")
        return (F.when(F.startswith(t, F.lit("'")) | F.startswith(t, F.lit('"')), _json_string(t))
                .when(F.startswith(t, F.lit("Decimal('")), F.regexp_extract(t, "'(.*)'", 1)).otherwise(code))

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_LEGACY_TOKEN), 1), convert), "")


DECODED_FIELDS = ["body_format"] + TRIP_FIELDS + PARTY_FIELDS


def decoded(messages: DataFrame, keep=None, coord: T.DecimalType = COORD) -> DataFrame:
    """Add ``body_format`` and the decoded trip fields to ``messages``; numbers of locations are of type ``coord``.

    Three stages: the body is parsed once into a struct, the two locations
    once into arrays, then fields are read from those columns, so each record
    is parsed exactly once even when later filters test the fields.
    """
    keep = list(keep) if keep is not None else messages.columns
    text = body_text(F.col("value"))
    is_legacy = text.rlike(r'^\s*"')
    payload = F.when(is_legacy, legacy_to_json(F.get_json_object(text, "$"))).otherwise(text)
    # As the only element of an array: text after the object makes it malformed.
    bodies = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), T.ArrayType(BODY_SCHEMA), _JSON_OPTIONS)
    # The parse is the output of a one-row generator: Catalyst pushes filters
    # through projections by inlining them, which would repeat the parse
    # inside every predicate, but it never pushes a predicate on generated
    # columns below the generator.
    stage1 = messages.select(*keep, F.inline(F.transform(F.array(bodies), lambda parsed: F.struct(
        F.when((F.size(parsed) == 1) & (F.length(text) > 0), F.try_element_at(parsed, F.lit(1))).alias("_body"),
        is_legacy.alias("_legacy"),
    ))))
    b = F.col("_body")

    def nums(loc: Column) -> Column:
        # Anything but a list of numbers is present, yet holds no numbers.
        listed = F.when(~F.contains(loc, F.lit('"')), F.from_json(loc, "array<string>"))
        return F.when(loc.isNotNull(), F.coalesce(F.transform(listed, lambda x: x.try_cast(coord)), F.array().cast(T.ArrayType(coord))))

    # Locations are parsed behind a second generator for the same reason.
    stage2 = stage1.select(
        *keep,
        F.when(b.isNotNull(), F.when(F.col("_legacy"), F.lit("repr")).otherwise(F.lit("json"))).alias("body_format"),
        *[b[f].alias(f) for f in TRIP_FIELDS + PARTY_FIELDS if not f.endswith("location")],
        F.inline(F.array(F.struct(nums(b["start_location"]).alias("start_location"), nums(b["end_location"]).alias("end_location")))),
    )
    return stage2.select(*keep, "body_format", *TRIP_FIELDS, *PARTY_FIELDS)


def decode_messages(messages: DataFrame, keep=("partition", "offset", "value")) -> DataFrame:
    """Decode topic records into trip fields, keeping the raw body.

    Output: the ``keep`` columns, ``body_format`` (json, repr or null when
    the body does not decode), text fields as given, locations as
    ``array<decimal(10,7)>``.  Works on batch and streaming frames.
    """
    return decoded(messages, keep)


def trip_body_json(df: DataFrame) -> Column:
    """JSON object text for a trip row (six fields, then the three ids, nulls kept)."""
    def loc(lat, lon):
        return F.when(F.col(lat).isNotNull() | F.col(lon).isNotNull(),
                      F.format_string("[%s,%s]", _num_text(F.col(lat)), _num_text(F.col(lon))))

    def q(c):
        return F.when(c.isNotNull(), F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2)) \
            .otherwise(F.lit("null"))

    parts = [
        F.concat(F.lit('{"trip_id":'), q(F.col("trip_id"))),
        F.concat(F.lit('"start_time":'), q(iso_text(F.col("start_time")))),
        F.concat(F.lit('"end_time":'), q(iso_text(F.col("end_time")))),
        F.concat(F.lit('"start_location":'), F.coalesce(loc("start_lat", "start_lon"), F.lit("null"))),
        F.concat(F.lit('"end_location":'), F.coalesce(loc("end_lat", "end_lon"), F.lit("null"))),
        F.concat(F.lit('"status":'), q(F.col("status"))),
    ] + [F.concat(F.lit(f'"{p}":'), q(F.col(p))) for p in PARTY_FIELDS]
    return F.concat(F.concat_ws(",", *parts), F.lit("}"))


def _num_text(c: Column) -> Column:
    """Decimal as plain text without trailing zeros ("40.7127530" -> "40.712753")."""
    s = c.cast("string")
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", ".0")
    return F.when(c.isNull(), F.lit("null")).otherwise(s)


def trip_body_legacy(df: DataFrame) -> Column:
    """Legacy body: JSON string of a Python dict; null ids are left out."""
    def dec(c):
        return F.format_string("Decimal('%s')", _num_text(F.col(c)))

    def part(c):
        return F.when(F.col(c).isNotNull(), dec(c)).otherwise(F.lit("None"))

    def loc(lat, lon):
        return F.when(F.col(lat).isNull() & F.col(lon).isNull(), F.lit("None")) \
            .otherwise(F.concat(F.lit("("), part(lat), F.lit(", "), part(lon), F.lit(")")))

    def s(c):
        # Python's repr: double quotes when the text holds ' but no ", else single
        # quotes with ' and backslash escaped.
        esc = F.regexp_replace(c, r"\\", r"\\\\")
        quoted = F.when(F.contains(c, F.lit("'")) & ~F.contains(c, F.lit('"')), F.concat(F.lit('"'), esc, F.lit('"'))) \
            .otherwise(F.concat(F.lit("'"), F.regexp_replace(esc, "'", r"\\'"), F.lit("'")))
        return F.when(c.isNotNull(), quoted).otherwise(F.lit("None"))

    parts = [
        F.concat(F.lit("'trip_id': "), s(F.col("trip_id"))),
        F.concat(F.lit("'start_time': "), s(iso_text(F.col("start_time")))),
        F.concat(F.lit("'end_time': "), s(iso_text(F.col("end_time")))),
        F.concat(F.lit("'start_location': "), loc("start_lat", "start_lon")),
        F.concat(F.lit("'end_location': "), loc("end_lat", "end_lon")),
        F.concat(F.lit("'status': "), s(F.col("status"))),
    ] + [F.when(F.col(p).isNotNull(), F.concat(F.lit(f"'{p}': "), s(F.col(p)))) for p in PARTY_FIELDS]
    inner = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    # to_json of a one-element array quotes and escapes the text as a JSON string.
    arr = F.to_json(F.array(inner))
    return arr.substr(F.lit(2), F.length(arr) - 2)


def encode_messages(trips: DataFrame, format: str = "json") -> DataFrame:
    """Turn stored trips into keyless message bodies.

    ``json`` (default) writes a JSON object; ``repr`` writes the legacy form.
    Output: ``trip_id``, ``key`` (null) and ``value`` (UTF-8 bytes).
    """
    if format == "json":
        body = trip_body_json(trips)
    elif format == "repr":
        body = trip_body_legacy(trips)
    else:
        raise ValueError(f"unknown message format {format!r}")
    return trips.select("trip_id", F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))


def encode_records(records: DataFrame, key: str | None = None) -> DataFrame:
    """Turn rows of any table into messages: ``key`` and ``value``, a JSON object of all columns.

    Nulls are kept as JSON nulls. ``key`` names the column that holds the
    message keys; without it messages have none.
    """
    keys = F.col(key).cast("string") if key else F.lit(None)
    body = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return records.select(keys.cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))


def normalize_bodies(messages: DataFrame) -> DataFrame:
    """Rewrite legacy bodies as JSON objects with the same fields, values and order.

    JSON bodies and bodies that do not decode keep their exact bytes.
    """
    cols = messages.columns
    d = decoded(messages, keep=cols)
    text = body_text(F.col("value"))
    strict = legacy_to_json(F.get_json_object(text, "$"))
    new_value = F.when(F.col("body_format") == "repr", F.encode(strict, "UTF-8")).otherwise(F.col("value"))
    return d.select(*[new_value.alias(c) if c == "value" else F.col(c) for c in cols])
