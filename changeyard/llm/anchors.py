"""Find every stretch of a fixed length that a corpus repeats, through shared anchors.

Each window of ``length`` symbols chooses an anchor: the short gram inside it
with the smallest digest, the leftmost on ties. The choice depends on the
window's content alone, so two equal windows choose equal anchors at the same
place. Neighbouring windows mostly share one anchor; such a run of windows is
one row (a window in about 14 for words, in about 80 for bytes), which is what
makes an exact search over all windows of a corpus affordable:

* a run whose anchor occurs once in the corpus holds no repeated window;
* a run whose whole stretch of symbols occurs again is repeated throughout;
* only the runs in between, where a repeat begins or ends, need a closer look.

All counting is grouped and joined by digest, so a stretch that a third of all
documents share is one row per task after partial aggregation, and Spark can
split the join that hands the counts back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.tables import stored
from changeyard.llm.textcodes import Rolling, signed

RUNS = "row_key bigint, start int, n int, turns int, anchor bigint, path bigint"


def keyed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id and text of each row, with one key for both: rows alike in both are copies."""
    return documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_key"),
    )


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def window_runs(rolling: Rolling, bounds: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document, first and last window, anchor and path digests.

    ``bounds`` holds the documents' ranges in the sequence; no window crosses them.
    """
    total = int(bounds[-1])
    if total < length:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),) * 2
    grams = rolling.grams(gram)
    low = np.uint64(0xFFFFFFFF)
    place = np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_min((grams & ~low) | place, length - gram + 1) & low).astype(np.int64)
    fits = np.zeros(total + 2, np.int32)
    long = np.flatnonzero(np.diff(bounds) >= length)
    np.add.at(fits, bounds[long], 1)
    np.add.at(fits, bounds[long + 1] - length + 1, -1)
    fits = np.cumsum(fits)[: len(anchor)] > 0
    edge = np.ones(len(anchor) + 1, bool)
    edge[1:-1] = (anchor[1:] != anchor[:-1]) | ~fits[1:] | ~fits[:-1]
    # two documents' windows are never neighbours: the last starts of one lie between them, unless length is 1
    edge[bounds[long]] = True
    first, last = np.flatnonzero(fits & edge[:-1]), np.flatnonzero(fits & edge[1:])
    documents = np.searchsorted(bounds, first, "right") - 1
    return documents, first, last, grams[anchor[first]], rolling.digests(first, last + length)


def run_batch(keys: np.ndarray, rolling: Rolling, bounds: np.ndarray, length: int, gram: int) -> pa.RecordBatch:
    """The runs of a block, one row each.

    Text that goes round in a circle, such as two words in turn, has the same run again
    and again. These are one row with their number in ``turns``; ``n`` is the length of one.
    """
    documents, first, last, anchor, path = window_runs(rolling, bounds, length, gram)
    opens = np.ones(len(first), bool)
    opens[1:] = (path[1:] != path[:-1]) | (documents[1:] != documents[:-1]) | (first[1:] != last[:-1] + 1)
    at = np.flatnonzero(opens)
    documents, first, last = documents[at], first[at], last[at]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys[documents]),
            pa.array((first - bounds[documents]).astype(np.int32)),
            pa.array((last - first + 1).astype(np.int32)),
            pa.array(np.diff(at, append=len(opens)).astype(np.int32)),
            pa.array(signed(anchor[at])),
            pa.array(signed(path[at])),
        ],
        ["row_key", "start", "n", "turns", "anchor", "path"],
    )


def judged_runs(runs: DataFrame, *facts: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sort the runs that share an anchor into those repeated as a whole and those to look into.

    Returns the runs with a shared anchor; their distinct paths (``anchor, path, uses``
    and the aggregates ``facts``), which repeat as a whole if they have two uses or
    more; and the runs in which single windows still have to be compared (``row_key,
    start, n, anchor, whole``). The last also hold one copy of each whole run that a
    partly repeated run of the same anchor may match.
    """
    anchors = stored(runs.groupBy("anchor").agg(F.sum("turns").alias("uses")).where("uses > 1").select("anchor"), "shared-anchors")
    shared = stored(runs.join(anchors, "anchor", "left_semi"), "shared-runs")
    sample = F.min(F.struct("row_key", "start", "n")).alias("sample")
    paths = stored(shared.groupBy("anchor", "path").agg(F.sum("turns").alias("uses"), sample, *facts), "paths")
    parting = paths.where("uses = 1").select("anchor").distinct()
    unclear = paths.join(parting, "anchor", "left_semi").select("sample.*", "anchor", (F.col("uses") > 1).alias("whole"))
    return shared, paths, unclear
