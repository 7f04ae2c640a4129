"""Positional layout of a change record: which cells to keep and which form the key.

A record of width ``N`` is ``m`` header cells followed by a before image and
an after image of ``k`` cells each (``N = m + 2k``). Two layouts are offered:

``midpoint``
    The established fingerprint scheme, kept so that existing fingerprints stay
    comparable: keep the header and every cell from ``h = (N - 2) // 2`` on,
    and take key positions from the *projected* row (start ``h`` for an
    insert, start ``m`` otherwise). With a 4-cell header this keeps three cells
    of the before image and picks key cells that are generally not the image's
    key cells.

``aligned``
    Keep the header and the after image, and take the key from the after image
    for an insert and from the before image for any other operation, so one
    entity keeps one fingerprint across I, U and D.

All positions returned here are positions in the *input* row.
"""

from __future__ import annotations

from dataclasses import dataclass

LAYOUTS = ("midpoint", "aligned")


@dataclass(frozen=True)
class Layout:
    kind: str
    width: int
    header_cols: int = 4
    key_cols: int = 1
    op_index: int = 2

    def __post_init__(self) -> None:
        if self.kind not in LAYOUTS:
            raise ValueError(f"layout must be one of {LAYOUTS}, not {self.kind!r}")
        m, n = self.header_cols, self.width
        if m < 1 or n <= m:
            raise ValueError(f"a record of width {n} cannot hold a {m}-cell header and a payload")
        if not 0 <= self.op_index < m:
            raise ValueError(f"operation position {self.op_index} is not a header position")
        if self.key_cols < 1:
            raise ValueError("a key needs at least one cell")
        if self.kind == "aligned":
            if (n - m) % 2:
                raise ValueError(f"aligned layout needs an even payload; width {n} with {m} header cells gives {n - m}")
            if self.key_cols > self.image_cols:
                raise ValueError(f"a {self.key_cols}-cell key does not fit a {self.image_cols}-cell image")
        else:
            h = self.split
            if h < m:
                raise ValueError(
                    f"midpoint layout overlaps header and tail below width {2 * m + 2}; got width {n}"
                )
            kept = len(self.kept_positions)
            for start in (h, m):
                if start + self.key_cols > kept:
                    raise ValueError(
                        f"a {self.key_cols}-cell key at projected position {start} runs past the {kept} kept cells"
                    )

    @property
    def image_cols(self) -> int:
        return (self.width - self.header_cols) // 2

    @property
    def split(self) -> int:
        """First kept payload position."""
        if self.kind == "midpoint":
            return (self.width - 2) // 2
        return self.header_cols + self.image_cols

    @property
    def header_positions(self) -> list[int]:
        return list(range(self.header_cols))

    @property
    def kept_positions(self) -> list[int]:
        return self.header_positions + list(range(self.split, self.width))

    def _input_position(self, projected: int) -> int:
        kept = self.kept_positions
        return kept[projected]

    @property
    def insert_key_positions(self) -> list[int]:
        """Key cells hashed when the operation is exactly ``I``."""
        if self.kind == "aligned":
            start = self.header_cols + self.image_cols
            return list(range(start, start + self.key_cols))
        return [self._input_position(p) for p in range(self.split, self.split + self.key_cols)]

    @property
    def other_key_positions(self) -> list[int]:
        """Key cells hashed for any other operation, null included."""
        if self.kind == "aligned":
            return list(range(self.header_cols, self.header_cols + self.key_cols))
        m = self.header_cols
        return [self._input_position(p) for p in range(m, m + self.key_cols)]

    @property
    def read_positions(self) -> list[int]:
        """Every input position the normalization needs, in order."""
        return sorted(set(self.kept_positions) | set(self.insert_key_positions) | set(self.other_key_positions))
