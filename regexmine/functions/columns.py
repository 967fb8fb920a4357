"""Column expressions shared by the jobs. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64 alphabet with '=' padding allowed only at the end.
BASE64_BODY = r"\A[A-Za-z0-9+/]*={0,2}\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_padded_base64(c) -> Column:
    """True for non-empty, padded, standard base64 text.

    A length check plus a single character-class scan; a repeated group such
    as ``(....)*`` would make the JVM regex recurse once per quad and overflow
    its stack on long payloads.
    """
    c = col(c)
    return (F.length(c) > 0) & (F.length(c) % 4 == 0) & c.rlike(BASE64_BODY)


def base64_decode(c) -> Column:
    """Bytes of a base64 field; call only on fields that passed :func:`is_padded_base64`."""
    return F.try_to_binary(col(c), F.lit("base64"))


def utf8_is_valid(b) -> Column:
    """True when the bytes are well-formed UTF-8 (no surrogates, overlong forms or stray bytes)."""
    return F.is_valid_utf8(col(b).cast("string"))


def has_surrogate_or_overlong(b) -> Column:
    """True when the bytes hold a whole encoded surrogate (ED A0..BF 80..BF) or
    overlong three-byte form (E0 80..9F 80..BF).

    The bytes are read as Latin-1 so that each byte is one character and the
    search stays aligned on byte boundaries.
    """
    latin1 = F.decode(col(b), "ISO-8859-1")
    return latin1.rlike(r"(?:\u00ed[\u00a0-\u00bf]|\u00e0[\u0080-\u009f])[\u0080-\u00bf]")


def codepoint_char(cp) -> Column:
    """The one-character string of a code point (exact for every scalar value;
    ``chr`` would wrap at 256)."""
    return F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(col(cp)), 8, "0"))),
                    "UTF-32")


def sha512_bytes(c) -> Column:
    """SHA-512 of the UTF-8 bytes of a string column, as 64 raw bytes."""
    return F.unhex(F.sha2(col(c).cast("binary"), 512))


def content_id(*parts) -> Column:
    """Stable 128-bit id (32 hex digits of SHA-256) of comma-joined parts.

    Ids come from content so that retries and re-runs produce the same keys
    without any global sequence. The first part must not contain a comma.
    """
    return F.substring(F.sha2(F.concat_ws(",", *[col(p) for p in parts]), 256), 1, 32)


def shrink_text(c, width: int = 80) -> Column:
    """Abbreviate text of ``width`` or more characters to both ends and a cut count.

    ``abcdefghij`` at width 5 becomes ``ab ... 6 chars ... ij``; shorter text,
    and text of fewer than two characters, is returned unchanged.
    """
    c = col(c)
    h = width // 2
    n = F.length(c)
    shortened = F.concat(
        F.substring(c, 1, h), F.lit(" ... "), (n - 2 * h).cast("string"),
        F.lit(" chars ... "), F.when(F.lit(h) > 0, F.substring(c, -h, h)).otherwise(F.lit("")))
    return F.when((n >= width) & (n >= 2), shortened).otherwise(c)


def flags_or_empty(c="flags") -> Column:
    return F.coalesce(col(c), F.lit(""))


def deviates(a_match, b_match, a_captured, b_captured, a_error, b_error) -> Column:
    """Whether two outcomes of one case differ.

    A difference is a null-safe change of the match result or of the capture
    array (element by element, NULL elements included), or an error on exactly
    one side. Error text and duration never count.
    """
    return (
        ~col(a_match).eqNullSafe(col(b_match))
        | ~col(a_captured).eqNullSafe(col(b_captured))
        | (col(a_error).isNull() != col(b_error).isNull())
    )


def align_captures(a_captured, b_captured) -> Column:
    """Drop the leading whole match of a full-shape capture array when it is
    exactly one element longer than the groups-shape array it is compared with."""
    a, b = col(a_captured), col(b_captured)
    return F.when(
        a.isNotNull() & b.isNotNull() & (F.size(b) == F.size(a) + 1),
        F.slice(b, 2, F.greatest(F.size(a), F.lit(0))),
    ).otherwise(b)
