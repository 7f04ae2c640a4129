"""Table-level operators on change records whose cells are columns.

Each operator is one ``select`` of native expressions, so a chain of them
collapses into one projection inside the scan's stage: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.keys import KEY_SEPARATOR, NULL_TEXT, composite_key, md5_fingerprint
from changeyard.functions.text import cleanse_cell, sql_ident
from changeyard.layout import Layout

PK_HASH = "pk_hash"
PK_STRING = "pk_string"
MONOLITH = "monolith"


def quoted(name: str) -> Column:
    """Column by exact name: dots and spaces in sidecar names are not paths."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_by_position(df: DataFrame, positions: Sequence[int], carry: Sequence[str] = ()) -> DataFrame:
    """Project columns by position, in list order, after the ``carry`` columns."""
    names = df.columns
    for p in positions:
        if not 0 <= p < len(names):
            raise ValueError(f"position {p} is outside a {len(names)}-column row")
    return df.select(*[quoted(c) for c in carry], *[quoted(names[p]) for p in positions])


def project_post_image(df: DataFrame, layout: Layout, cells: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Keep the header cells and the tail the layout keeps (see :class:`Layout`)."""
    cells = list(cells) if cells is not None else df.columns[: layout.width]
    return df.select(*[quoted(c) for c in carry], *[quoted(cells[p]) for p in layout.kept_positions])


def cleanse_all_columns(df: DataFrame, columns: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Cleanse every cell, keeping names: quote and form-feed removal, then edge trimming of U+0000..U+0020."""
    columns = [c for c in df.columns if c not in carry] if columns is None else list(columns)
    return df.select(*[quoted(c) for c in carry], *[cleanse_cell(quoted(c)).alias(c) for c in columns])


def pk_key_text(layout: Layout, cell: dict[int, Column]) -> Column:
    """Key text chosen by operation: insert key if the op is exactly ``I``, else the other key."""
    op = cell[layout.op_index]
    return F.when(
        op.eqNullSafe(F.lit("I")), composite_key([cell[i] for i in layout.insert_key_positions])
    ).otherwise(composite_key([cell[i] for i in layout.other_key_positions]))


def _cleansed_cells(cells: Sequence[str], layout: Layout) -> dict[int, Column]:
    return {i: cleanse_cell(quoted(cells[i])) for i in layout.read_positions}


def normalize(
    df: DataFrame,
    layout: Layout,
    cells: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    lineage: Column | None = None,
) -> DataFrame:
    """Kept cells cleansed, then the lineage column (if any), then ``pk_hash``.

    ``cells`` names the record's cells in input order (default: the first
    ``layout.width`` columns). The key cells are cleansed before hashing, and
    in the aligned layout the before-image key is read before it is dropped.
    The cells are cleansed as one array, so that the code Spark compiles stays
    small however wide the record is: with an expression per cell it outgrows
    what the JVM optimizes from a dozen cells on.
    """
    cells = list(cells) if cells is not None else df.columns[: layout.width]
    if len(cells) != layout.width:
        raise ValueError(f"layout width {layout.width} does not match {len(cells)} cells")
    missing = [cells[i] for i in layout.read_positions if cells[i] not in df.columns]
    if missing:
        raise ValueError(f"cells {missing[:5]} are needed by the layout but absent")
    lineage_name = None
    if lineage is not None:
        lineage_name = df.select(lineage).columns[0]
        if lineage_name not in df.columns:
            df = df.select("*", lineage)
    read = sorted(set(layout.read_positions))
    others = [*carry, *([lineage_name] if lineage_name is not None and lineage_name not in carry else [])]
    raw = F.expr(f"array({', '.join(sql_ident(cells[i]) for i in read)})")
    df = df.select(*[quoted(c) for c in others], F.transform(raw, cleanse_cell).alias("_cleansed"))
    cell = {i: f"get(_cleansed, {n})" for n, i in enumerate(read)}

    def key_sql(positions: list[int]) -> str:
        return f"array_join(array({', '.join(cell[i] for i in positions)}), '{KEY_SEPARATOR}', '{NULL_TEXT}')"

    key = (
        f"CASE WHEN {cell[layout.op_index]} <=> 'I' THEN {key_sql(layout.insert_key_positions)} "
        f"ELSE {key_sql(layout.other_key_positions)} END"
    )
    exprs = [sql_ident(c) for c in carry]
    exprs += [f"{cell[i]} AS {sql_ident(cells[i])}" for i in layout.kept_positions]
    if lineage_name is not None:
        exprs.append(sql_ident(lineage_name))
    exprs.append(f"md5({key}) AS {PK_HASH}")
    return df.selectExpr(*exprs)


def with_pk_hash(df: DataFrame, layout: Layout, cells: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Only the key hash of each record (cells cleansed before keying)."""
    cells = list(cells) if cells is not None else df.columns[: layout.width]
    cell = _cleansed_cells(cells, layout)
    return df.select(*[quoted(c) for c in carry], md5_fingerprint(pk_key_text(layout, cell)).alias(PK_HASH))


def pk_hash_audit(df: DataFrame, layout: Layout, cells: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Operation, key text and key hash side by side, to audit fingerprints."""
    cells = list(cells) if cells is not None else df.columns[: layout.width]
    cell = _cleansed_cells(cells, layout)
    key = pk_key_text(layout, cell)
    return df.select(
        *[quoted(c) for c in carry],
        cell[layout.op_index].alias("op"),
        key.alias(PK_STRING),
        md5_fingerprint(key).alias(PK_HASH),
    )


def flatten_monolith(
    df: DataFrame,
    delimiter: str = "|",
    null_as: str | None = None,
    columns: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join columns, in order, into one text column ``monolith``; nothing is escaped.

    By default a null cell and its delimiter are skipped, which shifts later
    fields. With ``null_as`` (for example ``""``) a null becomes that text, so
    every field keeps its position.
    """
    columns = [c for c in df.columns if c not in carry] if columns is None else list(columns)
    cols = [quoted(c) for c in columns]
    if null_as is None:
        joined = F.concat_ws(delimiter, *cols)
    else:
        joined = F.coalesce(F.array_join(F.array(*cols), delimiter, null_as), F.lit(""))
    return df.select(*[quoted(c) for c in carry], joined.alias(MONOLITH))


def preview(df: DataFrame, rows: int = 20, show: bool = True) -> DataFrame:
    """Up to ``rows`` rows of ``df``, in no defined order; prints the schema and the rows untruncated."""
    head = df.limit(rows)
    if show:
        df.printSchema()
        head.show(rows, truncate=False)
    return head
