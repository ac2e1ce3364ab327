"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around a payload: spaces, tabs, carriage returns and newlines.
_JSON_SPACE = " \t\r\n"
# Bare non-finite numbers that devices print but strict JSON parsers reject.
_BARE_NON_FINITE = r"(:\s*)-?(NaN|Infinity)(?=\s*[,}\]])"


def payload_text(payload: Column) -> Column:
    """UTF-8 text of a binary payload, with surrounding JSON white space removed."""
    return F.trim(payload.cast("string"), F.lit(_JSON_SPACE))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else (bare NaN / Infinity values allowed).

    The parser stops behind the first value, so the text is read as a field with another behind it. That
    one is named by the text's hash, which the text can't hold itself.
    """
    strict = F.regexp_replace(text, _BARE_NON_FINITE, "$1null")
    end = F.md5(text.cast("binary"))
    keys = F.json_object_keys(F.concat(F.lit('{"value":'), strict, F.lit(',"'), end, F.lit('":1}')))
    whole = keys == F.array(F.lit("value"), end)
    return F.coalesce(text.startswith("{") & whole, F.lit(False))


def top_level(text: Column) -> Column:
    """The JSON text as a variant, whose own fields tell their types; a bare NaN reads as null."""
    return F.try_parse_json(F.regexp_replace(text, _BARE_NON_FINITE, "$1null"))


def is_string_field(parsed: Column, field: str) -> Column:
    """True when the variant's own ``field`` is a string."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{field}", "variant"))
    return F.coalesce(kind == "STRING", F.lit(False))


def copies_once(df):
    """Each landed row once. Copies of a landed row are identical in every column, so a
    whole-row ``distinct`` keeps the same rows as deduplicating on the row key; it plans as a hash
    aggregate that drops copies map-side, where keeping one row per key by value would sort."""
    return df.distinct()


def real(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the fixed time bucket of ``seconds`` holding ``ts`` (UTC, independent of session)."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the day of ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 86400) * 86400)


def hash_bucket(seed: Column | int, key: Column) -> Column:
    """Deterministic 32-bit bucket of ``key``: the first 8 hex digits of md5('<seed>:<key>').

    It depends only on the seed and the key, never on partitioning, and other engines can
    reproduce it.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
