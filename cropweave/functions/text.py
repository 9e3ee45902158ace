"""SQL expressions for tokenising text, parsing numbers and quoting strings."""

from cropweave.functions.common import is_finite

_DECIMAL = r"r'\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"
# Control, format, unassigned and separator characters other than the space.
_UNPRINTABLE = r"[\p{C}\p{Z}&&[^ ]]"


def words(text: str = "text") -> str:
    """Return SQL that splits every line on single spaces, keeping empty tokens.

    Lines end at LF, CRLF or CR, and a trailing line ending does not start a new line. Null or empty
    input yields null.
    """
    eol_len = rf"""CASE WHEN endswith({text}, '\r\n') THEN 2
        WHEN endswith({text}, '\n') OR endswith({text}, '\r') THEN 1 END"""
    body = f"if({eol_len} IS NULL, {text}, left({text}, length({text}) - {eol_len}))"
    single_line = (
        rf"replace(replace(replace({body}, '\r\n', ' '), '\r', ' '), '\n', ' ')"
    )
    return f"if({text} != '', split({single_line}, ' '), NULL)"


def finite_number(text: str) -> str:
    """Return SQL that parses a finite decimal with optional sign and exponent, or yields null."""
    value = f"try_cast({text} AS double)"
    return f"if({text} RLIKE {_DECIMAL} AND {is_finite(value)}, {value}, NULL)"


def python_literal(text: str) -> str:
    """Return SQL that quotes and escapes text like ``repr``, readable by ``ast.literal_eval``."""
    quote = rf"""if(contains({text}, '\'') AND NOT contains({text}, '"'), '"', '\'')"""
    escaped = rf"""CASE
        WHEN letter = '\\' OR (letter = '\'' AND letter = {quote}) THEN concat('\\', letter)
        WHEN letter = '\t' THEN r'\t'
        WHEN letter = '\n' THEN r'\n'
        WHEN letter = '\r' THEN r'\r'
        WHEN letter NOT RLIKE r'{_UNPRINTABLE}' THEN letter
        WHEN ascii(letter) < 256 THEN format_string(r'\x%02x', ascii(letter))
        WHEN ascii(letter) < 65536 THEN format_string(r'\u%04x', ascii(letter))
        ELSE format_string(r'\U%08x', ascii(letter)) END"""
    chars = f"regexp_extract_all({text}, '(?s).', 0)"
    body = rf"""if({text} RLIKE r'[\\\x27]|{_UNPRINTABLE}',
        array_join(transform({chars}, letter -> {escaped}), ''), {text})"""
    return f"concat({quote}, {body}, {quote})"
