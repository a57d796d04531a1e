"""Translate the Python-style regular expressions used in rules for Spark's Java regex engine."""

import re
import warnings
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Java equivalents of Python's Unicode character classes. Java's own shorthands are ASCII-only,
# like Python's under the (?a) flag.
_UNICODE_CLASSES = {
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
    r"\S": r"[^\p{IsWhite_Space}\x1c-\x1f]",
    r"\d": r"\p{Nd}",
    r"\D": r"\P{Nd}",
    r"\w": r"[\p{L}\p{N}_]",
    r"\W": r"[^\p{L}\p{N}_]",
}

# Constructs whose syntax differs in Java, both in general and inside character classes.
_JAVA_REPLACEMENTS = {r"\v": r"\x0b", r"\Z": r"\z", "{": r"\{", "{,": "{0,"}
_JAVA_CHAR_CLASS_REPLACEMENTS = {r"\b": r"\x08", "[": r"\[", "]": r"\]", "&": r"\&"}

_REGEX_TOKEN_PATTERN = re.compile(
    r"""
      \\ (?P<octal> 0[0-7]{0,2} | [0-7]{3} )
    | \\U (?P<hexadecimal> \w{8} )
    | \\N \{ [^}]* \}
    | \\.
    | \{ (?: ,(?=\d*\}) | (?!\d+,?\d*\}) )
    | \[ (?P<members> \^? \]? (?: \\. | [^\]\\] )* ) \]
    | \(\?P< (?P<group> \w+ ) >
    | \(\?P= (?P<repeat> \w+ ) \)
    | (?P<comment> \(\?\# [^)]* \) )
    """,
    re.DOTALL | re.VERBOSE,
)
_CHAR_CLASS_TOKEN_PATTERN = re.compile(
    r"\\(?P<octal>[0-7]{1,3})|\\U(?P<hexadecimal>\w{8})|\\N\{[^}]*\}|\\.|.", re.DOTALL
)
_LEADING_FLAGS_PATTERN = re.compile(r"\(\?([aimsux]+)\)|")


def _translate_token(construct: re.Match, spellings: dict[str, str]) -> str:
    match construct.lastgroup:
        case "octal":
            return rf"\x{int(construct['octal'], 8):02x}"
        case "hexadecimal":
            return rf"\x{{{construct['hexadecimal']}}}"
        case "members":
            translate_class_token = partial(
                _translate_token, spellings=spellings | _JAVA_CHAR_CLASS_REPLACEMENTS
            )
            return f"[{_CHAR_CLASS_TOKEN_PATTERN.sub(translate_class_token, construct['members'])}]"
        # Hex-encode group names because Java allows only letters and digits in them.
        case "group":
            return f"(?<g{construct['group'].encode().hex()}>"
        case "repeat":
            return rf"\k<g{construct['repeat'].encode().hex()}>"
        case "comment":
            return ""
    return spellings.get(construct[0], construct[0])


def to_java_regex(pattern: str) -> str:
    """Translate a Python regex for ``rlike``. Only LF terminates a line for ``.`` and ``$``."""
    flags_match = _LEADING_FLAGS_PATTERN.match(pattern)
    flags = flags_match[1] or ""
    replacements = _JAVA_REPLACEMENTS
    if "a" not in flags:
        flags = flags + "u"
        replacements = replacements | _UNICODE_CLASSES
    body = _REGEX_TOKEN_PATTERN.sub(
        partial(_translate_token, spellings=replacements), pattern[flags_match.end() :]
    )
    return f"(?d{flags.replace('a', '')}){body}"


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Return whether a regex is valid in both Python and Spark, so that it cannot fail mid-scan."""
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            re.compile(pattern)
        spark.sql(
            "SELECT '' RLIKE ? FROM VALUES (0)", [to_java_regex(pattern)]
        ).collect()
    except (re.error, OverflowError, PySparkException):
        return False
    return True
