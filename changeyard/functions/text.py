"""Column expressions for raw delimited lines and their cells.

Everything here returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

# Every Unicode space and separator (categories Zs, Zl and Zp); all lie below U+3001.
SEPARATORS = "".join(chr(i) for i in range(0x3001) if unicodedata.category(chr(i)) in ("Zs", "Zl", "Zp"))

# The 33 characters U+0000 to U+0020: the C0 controls and space.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))

# Characters deleted from every cell before edge stripping: double quote
# and form feed.
DELETED = '"\x0c'

# White space before one of the separators U+0085, U+2028 and U+2029 that ends the text. The match
# begins where the white space does, so long blank stretches are read once.
_BEFORE_SEPARATOR = f"[{ASCII_SPACE}](?<![{ASCII_SPACE}]{{2}})[{ASCII_SPACE}]*+(?=[\x85\u2028\u2029]\\z)"

# A line is blank when it holds no character above U+0020.
_CONTENT = r"[^\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_content(line: Column | str) -> Column:
    """True when the line holds a character above U+0020 (it is not blank)."""
    return _col(line).rlike(_CONTENT)


def _without_deleted(c: Column | str) -> Column:
    """The cell without deleted characters and white space before a final separator.

    The separators are not ASCII, so an ASCII cell (as many bytes as characters), the usual
    case, is spared the regular expression, which costs more than all the rest.
    """
    plain = c = _col(c)
    for ch in DELETED:
        plain = F.replace(plain, F.lit(ch), F.lit(""))
    return F.when(F.octet_length(c) == F.length(c), plain).otherwise(F.regexp_replace(F.translate(c, DELETED, ""), _BEFORE_SEPARATOR, ""))


def cleanse_whitespace(c: Column | str) -> Column:
    """Delete ``"`` and form feeds, then strip ASCII whitespace from both ends.

    A U+0085, U+2028 or U+2029 at the very end stays, and whitespace directly before
    it goes. Null stays null and ``'""'`` becomes the empty string. Other characters,
    such as U+0001 and U+00A0, survive, at the edges too.
    """
    return F.btrim(_without_deleted(c), F.lit(ASCII_SPACE))


def cleanse_cell(c: Column | str) -> Column:
    """Cleanse one cell: :func:`cleanse_whitespace`, then strip U+0000..U+0020.

    ASCII whitespace is a subset of U+0000..U+0020, so one strip of the wider
    set gives the same result as stripping both in turn.
    """
    return F.btrim(_without_deleted(c), F.lit(CONTROL_AND_SPACE))


def strip_separators(c: Column | str) -> Column:
    """Strip Unicode spaces and separators from both ends, as when values are compared."""
    return F.btrim(_col(c), F.lit(SEPARATORS))


def split_cells(line: Column | str, delimiter: str = "|") -> Column:
    """Split a line at every delimiter, quotes not honoured; keeps empty cells."""
    import re

    return F.split(_col(line), re.escape(delimiter), -1)


def cell_at(cells: Column | str, position: int) -> Column:
    """Cell ``position`` (0-based) of a split line: null when missing or empty."""
    return F.nullif(F.get(_col(cells), F.lit(position)), F.lit(""))


def leading_cell(line: Column | str, position: int, delimiter: str = "|") -> Column:
    """Raw cell ``position`` of a line that has it, found without splitting the rest."""
    head = F.substring_index(_col(line), delimiter, position + 1)
    return head if position == 0 else F.substring_index(head, delimiter, -1)


def delimiter_cell_count(line: Column | str, delimiter: str = "|") -> Column:
    """Number of cells of a line split at every delimiter: delimiters plus one."""
    line = _col(line)
    return (F.length(line) - F.length(F.replace(line, F.lit(delimiter), F.lit(""))) + 1).cast("int")


def csv_cell_count(line: Column | str, delimiter: str = ",") -> Column:
    """Number of cells of a CSV line: delimiters outside double quotes plus one.

    Quoted runs (from a quote to the next quote) are removed first, so a
    doubled quote inside a quoted cell is handled as two adjacent runs.
    """
    import re

    outside = F.regexp_replace(_col(line), r'"[^"]*"', "")
    return delimiter_cell_count(outside, delimiter) if len(delimiter) == 1 else F.size(
        F.split(outside, re.escape(delimiter), -1)
    )


_NON_ASCII = r"[^\x00-\x7F]"


def uri_file_name(name: Column | str) -> Column:
    """A file's base name as written in its URI, with non-ASCII as UTF-8 ``%XX``.

    Spark's ``_metadata.file_name`` already encodes space as ``%20`` and ``%``
    as ``%25`` and keeps ``+``; non-ASCII letters stay raw there. They are
    encoded here character by character, and only for names that hold one.
    """
    name = _col(name)
    chars = F.regexp_extract_all(name, F.lit("(?s)(.)"), F.lit(1))  # whole characters, also above U+FFFF
    encoded = F.array_join(
        F.transform(chars, lambda ch: F.when(ch.rlike(_NON_ASCII), F.url_encode(ch)).otherwise(ch)), ""
    )
    return F.when(name.rlike(_NON_ASCII), encoded).otherwise(name)


def uri_encode_name(raw_name: Column | str) -> Column:
    """A raw base name as it is written in a file URI: ``%`` as ``%25``, space as ``%20``,
    non-ASCII as UTF-8 ``%XX``, ``+`` kept."""
    return uri_file_name(F.replace(F.replace(_col(raw_name), F.lit("%"), F.lit("%25")), F.lit(" "), F.lit("%20")))


def trim_spaces(c: Column | str) -> Column:
    """Strip spaces (U+0020 only) from both ends."""
    return F.btrim(_col(c), F.lit(" "))


def sql_ident(name: str) -> str:
    """A column name quoted for Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _sql_chars(chars: str) -> str:
    return "".join("\\u%04x" % ord(ch) for ch in chars)


def cleanse_cell_sql(expr: str) -> str:
    """:func:`cleanse_cell` as Spark SQL text over the SQL expression ``expr``."""
    kept = f"regexp_replace(translate({expr}, '{_sql_chars(DELETED)}', ''), '{_sql_chars(_BEFORE_SEPARATOR)}', '')"
    return f"btrim({kept}, '{_sql_chars(CONTROL_AND_SPACE)}')"
