r"""Decode customer ids, which the source system exports as bytes literals.

The id consists of the ASCII alphanumerics in the decoded bytes: ``b'\xa3A-b_9\n'`` gives ``Ab9``.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    conv,
    decode,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

# Single-character escape sequences and their decoded values.
_ESCAPE_NAMES = "\\'\"abfnrtv"
_ESCAPE_VALUES = "\\'\"\a\b\f\n\r\t\v"

_BODY_CHARACTERS = set(map(chr, range(0x80))) - set("\0\n\r")
_HIGH_BYTES = bytes(range(0x80, 0x100))


def _build_char_class(characters: Iterable[str], but: str = "") -> str:
    # Java matches listed characters with one table lookup, but tests ranges and classes in turn.
    return (
        "["
        + "".join(rf"\x{ord(char):02x}" for char in sorted(set(characters) - set(but)))
        + "]"
    )


_HEX_DIGIT_PATTERN = _build_char_class(string.hexdigits)


def _build_quoted_body_pattern(quote: str) -> str:
    unescaped_char = _build_char_class(_BODY_CHARACTERS, but="\\" + quote)
    escape_sequence = rf"\\(?:x{_HEX_DIGIT_PATTERN}{_HEX_DIGIT_PATTERN}|{_build_char_class(_BODY_CHARACTERS, but='x')})"
    return f"{quote}{unescaped_char}*(?:{escape_sequence}{unescaped_char}*)*+{quote}"


_BYTES_LITERAL_PATTERN = (
    r"\Ab(?:" + "|".join(map(_build_quoted_body_pattern, "'\"")) + r")\z"
)

# Match escaped non-printable bytes, named escapes and punctuation, which are never part of an id.
_UNPRINTABLE_PATTERN = (
    f"x(?:{_build_char_class(string.hexdigits, but='234567')}{_HEX_DIGIT_PATTERN}|7f)"
)
_PUNCTUATION_PATTERN = _build_char_class(
    _BODY_CHARACTERS, but="\\" + string.ascii_letters + string.digits
)
_STRIP_PATTERN = rf"\\(?:{_UNPRINTABLE_PATTERN}|{_build_char_class(_ESCAPE_NAMES)})|{_PUNCTUATION_PATTERN}"

# Match a run of unescaped characters, a run of hex escapes, an octal escape or any other escape.
_TOKEN_PATTERN = r"[^\\]++|(?:\\x..)++|\\[0-7]{1,3}|\\."


def is_bytes_literal(text: Column) -> Column:
    """Return whether the text is exactly one well-formed ``b'...'`` or ``b"..."`` literal."""
    return text.rlike(_BYTES_LITERAL_PATTERN)


def _token_to_hex(token: Column) -> Column:
    escape_body = substring(token, 2, 3)
    octal_value = conv(escape_body, 8, 10).cast("int") % 256
    decoded_char = translate(escape_body, _ESCAPE_NAMES, _ESCAPE_VALUES)
    return (
        when(~token.startswith("\\"), F.hex(token))
        .when(token.startswith("\\x"), replace(token, lit("\\x")))
        .when(escape_body.rlike("[0-7]"), lpad(F.hex(octal_value), 2, "0"))
        .when(
            lit(_ESCAPE_NAMES).contains(escape_body), lpad(F.hex(decoded_char), 2, "0")
        )
        .otherwise(F.hex(token))
    )


def literal_bytes(literal: Column) -> Column:
    """Parse a well-formed bytes literal into a binary value."""
    body = literal.substr(lit(3), octet_length(literal) - 3)
    tokens = regexp_extract_all(body, lit(_TOKEN_PATTERN), 0)
    return unhex(array_join(transform(tokens, _token_to_hex), ""))


def clean_bytes_literal(literal: Column) -> Column:
    """Strip punctuation, named escapes and hex escapes of non-printable bytes from a literal.

    This prepares the input to ``extract_id_from_literal``. Callers store the result in a column so
    that it is computed only once.
    """
    return regexp_replace(literal, _STRIP_PATTERN, "")


def extract_id_from_literal(literal: Column, cleaned: Column) -> Column:
    """Extract the alphanumeric id from a well-formed literal, or return null if there is none.

    ``cleaned`` is the output of ``clean_bytes_literal``, which is almost always just the ``b``
    prefix and the id. The literal is decoded byte by byte only if escapes remain, since they may
    encode letters.
    """
    decoded_id = regexp_replace(
        decode(literal_bytes(literal), "ISO-8859-1"), r"\P{Alnum}", ""
    )
    return when(cleaned.contains("\\"), nullif(decoded_id, lit(""))).when(
        cleaned != "b", substr(cleaned, lit(2))
    )


def decode_cp866(data: Column) -> Column:
    """Decode bytes as code page 866, which Spark's ``decode`` does not support."""
    return translate(
        decode(data, "ISO-8859-1"),
        _HIGH_BYTES.decode("latin-1"),
        _HIGH_BYTES.decode("cp866"),
    )
