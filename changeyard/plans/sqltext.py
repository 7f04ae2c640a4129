"""Building blocks for the reference SQL (DuckDB dialect) that states query results over the line tables.

These produce SQL text only; the queries themselves are constants in the
modules that use them.
"""

from __future__ import annotations

def without_quotes(expr: str) -> str:
    """Delete " and form feed, and the white space right before a final U+0085, U+2028 or U+2029."""
    return (
        "regexp_replace(replace(replace(" + expr + ", '\"', ''), chr(12), ''), "
        "'[ \\t\\n\\x0B\\x0C\\r]+([\x85\u2028\u2029])$', '\\1')"
    )


def clean(expr: str) -> str:
    """A cleansed cell: without quotes, then without U+0000..U+0020 at both ends."""
    return "regexp_replace(" + without_quotes(expr) + ", '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def cell(i: int, cells: str = "cells") -> str:
    """Raw cell i (0-based) of a DuckDB list; null when missing or empty."""
    return f"nullif({cells}[{i + 1}], '')"


def ccell(i: int, cells: str = "cells") -> str:
    return clean(cell(i, cells))


def uri_name(expr: str) -> str:
    """File name as written in its URI (space %20, % %25, non-ASCII %XX, + kept)."""
    return f"replace(url_encode({expr}), '%2B', '+')"


NON_BLANK = "regexp_matches(line, '[^\\x00-\\x20]')"


def feed_files(feed_id: int) -> str:
    return f"(SELECT DISTINCT file_id, feed_id, dir, file_name FROM landings WHERE feed_id = {feed_id})"


def feed_records(feed_id: int, extra: str = "") -> str:
    """Non-blank lines of a feed's files with their split cells."""
    return (
        f"(SELECT c.file_id, c.line_no, c.line, f.file_name, f.dir, string_split(c.line, '|') AS cells{extra} "
        f"FROM change_lines c JOIN {feed_files(feed_id)} f USING (file_id) WHERE {NON_BLANK})"
    )


def key(cells_sql: list[str]) -> str:
    return " || '~' || ".join(f"coalesce({c}, 'null')" for c in cells_sql)


def extract_cells(expr: str = "line") -> str:
    """CSV cells of an extract line, double quotes honoured (a quoted cell loses its quotes)."""
    return (
        f"list_transform(regexp_extract_all(',' || {expr}, ',(\"[^\"]*\"|[^,]*)', 1), "
        "lambda x: CASE WHEN length(x) >= 2 AND x[1] = '\"' AND x[-1] = '\"' THEN x[2:-2] ELSE x END)"
    )


def extract_records(feed_id: int) -> str:
    """Non-blank extract lines of a feed's files with their CSV cells."""
    return (
        f"(SELECT e.file_id, e.line_no, e.line, f.file_name, f.dir, {extract_cells('e.line')} AS cells "
        f"FROM extract_lines e JOIN {feed_files(feed_id)} f USING (file_id) WHERE {NON_BLANK})"
    )


# Valid change records of every change feed: exactly W cells and a first cell
# that is not the header name; with the feed's shape and the file's landing time.
VALID_CHANGE_RECORDS = (
    "(SELECT c.file_id, c.line_no, c.line, f.feed_id, f.landed_at, s.W, s.m, s.k, s.key_cols, "
    "string_split(c.line, '|') AS cells, "
    + clean("nullif(string_split(c.line, '|')[1], '')") + " AS commit_ts, "
    + clean("nullif(string_split(c.line, '|')[3], '')") + " AS op "
    "FROM change_lines c "
    "JOIN (SELECT DISTINCT file_id, feed_id, landed_at FROM landings) f USING (file_id) "
    "JOIN (SELECT feed_id, header_cols AS m, image_cols AS k, header_cols + 2 * image_cols AS W, key_cols "
    "FROM feeds WHERE record_kind = 'change') s USING (feed_id) "
    "WHERE len(string_split(c.line, '|')) = s.W AND "
    + clean("nullif(string_split(c.line, '|')[1], '')") + " IS DISTINCT FROM 'commit_ts')"
)


def image_key_text(start: str) -> str:
    """Key text from the cleansed cells at 0-based position ``start`` (an SQL expression), key_cols of them."""
    return (
        f"array_to_string(list_transform(list_slice(cells, ({start}) + 1, ({start}) + key_cols), "
        f"lambda x: coalesce({clean('nullif(x, ' + chr(39) + chr(39) + ')')}, 'null')), '~')"
    )


ALIGNED_KEY_TEXT = f"CASE WHEN op = 'I' THEN {image_key_text('m + k')} ELSE {image_key_text('m')} END"
