"""Fingerprints of documents as invertible Bloom lookup tables of their paragraphs.

A text is cut into short passages at line ends and at spaces that the letters
before them pick, so an edit changes only the passages it touches. A sketch adds
each passage's digest into three cells. Subtracting two versions' sketches
cancels what they share; cells left with a single digest give it away, and taking
that digest out of its other cells uncovers more, until all differences are
known. If a sketch is too small for that, both versions get one four times as
large.

A stored fingerprint has as many cells as it takes to uncover all its passages, so it
can be laid out again at any size. Two fingerprints can therefore be compared whatever
their sizes and differences, without the texts.

All documents of a block are subtracted and peeled side by side in numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.textcodes import Rolling, blocks, mixed, signed

#: Cells of the first sketches that two versions are compared by, in three equal parts.
CELLS = 12
GROWTH = 4
#: One space in this many ends a passage, near the start of a text and after it; powers of two.
#: Short passages at the start tell short texts apart, longer ones keep the fingerprints of long texts small.
START_SPACING, SPACING = 4, 16
START_BYTES = 256
#: Bytes after which a passage ends in any case.
LONGEST = 320

#: A stored cell. In memory, sketches are one array per field, which numpy adds to several times faster.
_CELL = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u8")])
Cells = dict[str, np.ndarray]


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct passages of each text: text index and digest, sorted by both."""
    mark = np.zeros(len(data), np.uint32)
    for back, factor in ((1, 2654435761), (2, 2246822519), (3, 3266489917)):
        mark[back:] += data[:-back] * np.uint32(factor)
    early = (offsets[:-1, None] + np.arange(3)).ravel()  # the letters before these belong to another text
    mark[early[early < len(data)]] = 1 << 16
    near = np.zeros(len(data) + 1, np.int8)
    np.add.at(near, offsets[:-1], 1)
    np.subtract.at(near, np.minimum(offsets[:-1] + START_BYTES, offsets[1:]), 1)
    spacing = np.where(np.cumsum(near[:-1], dtype=np.int8) > 0, np.uint32(START_SPACING - 1), np.uint32(SPACING - 1))
    cut = (data == 10) | ((data == 32) & (mark >> np.uint32(16) & spacing == 0))
    cuts = np.flatnonzero(cut)
    starts = np.union1d(cuts + 1, offsets)
    starts = starts[starts < len(data)]
    starts = starts[~cut[starts]]
    stops = np.union1d(cuts, offsets[1:])
    ends = stops[np.searchsorted(stops, starts, "right")]
    pieces = -(-(ends - starts) // LONGEST)  # repetitive text may hold no cut for long
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + piece * LONGEST
    ends = np.minimum(np.repeat(ends, pieces), starts + LONGEST)
    texts = np.searchsorted(offsets, starts, "right") - 1
    digests = Rolling(data).digests(starts, ends)
    order = np.lexsort((digests, texts))
    texts, digests = texts[order], digests[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (digests[1:] != digests[:-1])
    return texts[new], digests[new]


def _places(rows: np.ndarray, digests: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Each digest's cell in each third of its row's sketch."""
    first, third = bounds[rows], (bounds[rows + 1] - bounds[rows]) // 3
    return [first + part * third + (mixed(digests + np.uint64(part + 1)) % third.astype(np.uint64)).astype(np.int64) for part in range(3)]


def _add(table: Cells, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Add digests to their cells, or take them out where the sign is -1. Returns the cells."""
    wide, checks = signs.astype(np.uint64), mixed(digests ^ np.uint64(0x5851F42D4C957F2D))
    places = _places(rows, digests, bounds)
    for place in places:
        np.add.at(table["count"], place, signs.astype(np.int32))
        np.add.at(table["digests"], place, digests * wide)
        np.add.at(table["checks"], place, checks * wide)
    return places


def sketches(rows: np.ndarray, digests: np.ndarray, signs: np.ndarray, bounds: np.ndarray) -> Cells:
    """Sketches side by side, each from its bound to the next; a sign of -1 subtracts a digest."""
    table = {field: np.zeros(bounds[-1], _CELL[field]) for field in _CELL.names}
    _add(table, rows, digests, signs, bounds)
    return table


def peel(table: Cells, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what sketches hold: row, digest and sign of each passage, and which rows are complete. Empties ``table``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    look = np.arange(bounds[-1])
    while len(look):
        signs = table["count"][look]
        look, signs = look[np.abs(signs) == 1], signs[np.abs(signs) == 1].astype(np.int64)
        digests = table["digests"][look] * signs.astype(np.uint64)
        alone = table["checks"][look] * signs.astype(np.uint64) == mixed(digests ^ np.uint64(0x5851F42D4C957F2D))
        rows, digests, signs = np.searchsorted(bounds, look[alone], "right") - 1, digests[alone], signs[alone]
        order = np.lexsort((digests, rows))
        rows, digests, signs = rows[order], digests[order], signs[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (digests[1:] != digests[:-1])
        rows, digests, signs = rows[new], digests[new], signs[new]
        if not len(rows):
            break
        found.append((rows, digests, signs))
        look = np.concatenate(_add(table, rows, digests, -signs, bounds))
    left = np.flatnonzero((table["count"] != 0) | (table["digests"] != 0) | (table["checks"] != 0))
    complete = np.ones(len(bounds) - 1, bool)
    complete[np.searchsorted(bounds, left, "right") - 1] = False
    rows, digests, signs = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, digests, signs, complete


def differences(old: tuple[np.ndarray, np.ndarray], new: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, digest and sign (1: only old, -1: only new) of every passage in which two versions of ``n`` texts differ."""
    rows, digests = np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]])
    signs = np.repeat([1, -1], [len(old[0]), len(new[0])])
    open_rows, cells, found = np.arange(n), CELLS, []
    while len(open_rows):
        index = np.full(n, -1)
        index[open_rows] = np.arange(len(open_rows))
        use = index[rows] >= 0
        rows, digests, signs = rows[use], digests[use], signs[use]
        bounds = np.arange(len(open_rows) + 1) * cells
        got_rows, got_digests, got_signs, complete = peel(sketches(index[rows], digests, signs, bounds), bounds)
        done = complete[got_rows]
        found.append((open_rows[got_rows[done]], got_digests[done], got_signs[done]))
        open_rows, cells = open_rows[~complete], cells * GROWTH
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    all_rows, all_digests, all_signs = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(all_rows, kind="stable")
    return all_rows[order], all_digests[order], all_signs[order]


def _lists(rows: np.ndarray, digests: np.ndarray, n: int) -> pa.Array:
    bounds = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, pa.array(signed(digests)))


def fingerprints(rows: np.ndarray, digests: np.ndarray, n: int) -> list[str]:
    """The stored sketches of ``n`` texts' passages, each grown until all of its passages can be recovered."""
    size = np.bincount(rows, minlength=n)
    parts = size * 9 // 20 + 2  # about 1.35 cells a passage
    parts[size == 0] = 1
    found, open_rows = [""] * n, np.arange(n)
    while len(open_rows):
        index = np.full(n, -1)
        index[open_rows] = np.arange(len(open_rows))
        use = index[rows] >= 0
        rows, digests = rows[use], digests[use]
        bounds = np.concatenate([[0], np.cumsum(3 * parts[open_rows])])
        table = sketches(index[rows], digests, np.ones(len(rows), np.int64), bounds)
        stored = np.empty(bounds[-1], _CELL)
        for field in _CELL.names:
            stored[field] = table[field]
        raw, width = stored.tobytes(), _CELL.itemsize
        complete = peel(table, bounds)[3]
        for k in np.flatnonzero(complete):
            found[open_rows[k]] = base64.b64encode(raw[bounds[k] * width : bounds[k + 1] * width]).decode()
        open_rows = open_rows[~complete]
        parts[open_rows] += parts[open_rows] // 8 + 1
    return found


def fingerprinted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The passages that stored fingerprints hold: row and digest, sorted by both. A null holds none."""
    raw = [base64.b64decode(x or "") for x in column.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(x) // _CELL.itemsize for x in raw])]).astype(np.int64)
    stored = np.frombuffer(b"".join(raw), _CELL)
    rows, digests, _, complete = peel({field: stored[field].copy() for field in _CELL.names}, bounds)
    if not complete.all():
        raise ValueError("not a whole fingerprint")
    order = np.lexsort((digests, rows))
    return rows[order], digests[order]


def _fingerprint(texts: int):
    def of(column: pa.Array) -> pa.Array:
        found: list[str] = []
        for first, last, data, offsets in blocks(column):
            found += fingerprints(*passages(data, offsets), last - first)
        return pa.array(found, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = batch.num_columns - texts
            yield pa.RecordBatch.from_arrays([*batch.columns[:keep], *map(of, batch.columns[keep:])], batch.schema.names)

    return run


def _compare(others: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            keep = whole.num_columns - others
            for first, last, _, _ in blocks(whole.column(keep - 1)):
                batch, n = whole.slice(first, last - first), last - first
                own = fingerprinted(batch.column(keep - 1))
                columns = batch.columns[:keep]
                for column in batch.columns[keep:]:
                    other = fingerprinted(column)
                    rows, digests, signs = differences(own, other, n)
                    both = np.bincount(own[0], minlength=n) + np.bincount(other[0], minlength=n)
                    apart = np.bincount(rows, minlength=n)
                    likeness = np.where(both + apart > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)
                    old, new = signs > 0, signs < 0
                    fields = [column, pa.array(likeness), _lists(rows[old], digests[old], n), _lists(rows[new], digests[new], n)]
                    columns.append(pa.StructArray.from_arrays(fields, ["fingerprint", "likeness", "removed", "added"]))
                yield pa.RecordBatch.from_arrays(columns, whole.schema.names)

    return run


def _mapped(table: DataFrame, columns: list[str], function, types: list[str]) -> DataFrame:
    """Map ``columns`` through an Arrow function that changes the types of the last ones."""
    names = [f"c{k}" for k in range(len(columns))]
    rows = table.select(*(F.col(c).alias(n) for c, n in zip(columns, names, strict=True)))
    kept = [f.dataType.simpleString() for f in rows.schema][: len(columns) - len(types)]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, [*kept, *types], strict=True))
    return rows.mapInArrow(function, schema).toDF(*columns)


def add_fingerprints(documents: DataFrame, text_columns: list[str], keep_columns: list[str]) -> DataFrame:
    """``keep_columns``, and the fingerprint of each text under its column's name.

    Equal texts have equal fingerprints. Nulls count as empty texts, and repeated
    passages of a text count once.
    """
    return _mapped(documents, [*keep_columns, *text_columns], _fingerprint(len(text_columns)), ["string"] * len(text_columns))


def compare_fingerprints(table: DataFrame, column: str, other_columns: list[str], keep_columns: list[str]) -> DataFrame:
    """Compare a stored fingerprint with others in the same row; no text is needed.

    Returns ``keep_columns``, the fingerprint, and for each other one a struct under its
    column's name: the ``fingerprint``, the ``likeness`` (shared passages over all passages, 1 where
    there are none), and the digests of the passages ``removed`` and ``added``.
    """
    version = "struct<fingerprint:string,likeness:double,removed:array<bigint>,added:array<bigint>>"
    return _mapped(table, [*keep_columns, column, *other_columns], _compare(len(other_columns)), [version] * len(other_columns))


def compare_versions(documents: DataFrame, text_column: str, other_columns: list[str], keep_columns: list[str]) -> DataFrame:
    """Fingerprint a text and other versions in the same row, and compare the fingerprints.

    Returns ``keep_columns``, ``fingerprint``, and a struct for each other version, as
    :func:`compare_fingerprints` does.
    """
    prints = add_fingerprints(documents, [text_column, *other_columns], keep_columns)
    compared = compare_fingerprints(prints, text_column, other_columns, keep_columns)
    return compared.toDF(*keep_columns, "fingerprint", *other_columns)
