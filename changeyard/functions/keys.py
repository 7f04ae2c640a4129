"""Key text and key fingerprints as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between key cells, and the text that stands for a null cell.
KEY_SEPARATOR = "~"
NULL_TEXT = "null"


def composite_key(cells: Sequence[Column | str], separator: str = KEY_SEPARATOR, null_text: str = NULL_TEXT) -> Column:
    """Join key cells with ``separator``; a null cell is written ``null_text``.

    A null cell and the text ``null`` therefore give the same key text, and
    ``(a~b, c)`` and ``(a, b~c)`` collide; both are kept so fingerprints stay
    comparable with existing ones.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in cells]
    if not cols:
        raise ValueError("a key needs at least one cell")
    return F.array_join(F.array(*cols), separator, null_text)


def md5_fingerprint(text: Column | str) -> Column:
    """Lowercase hex MD5 of the UTF-8 bytes of a string."""
    return F.md5(F.col(text) if isinstance(text, str) else text)
