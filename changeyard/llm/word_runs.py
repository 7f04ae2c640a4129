"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the
same) that goes through at least a given number of periods and cannot be made longer
on either side.

Words are appended one by one to a suffix automaton. Its link tree holds, for each
repeated stretch, where that stretch ended last; a new word recolours the path from
its own state to the root. The path is kept as a few coloured segments, as in a
link-cut tree, so that only segments are visited. A segment that ended ``q`` words
ago and is long enough for the periods asked for is a run up to this word.

Most text has no run. Inside a run every few words have stood there one period
before, and no period is longer than the run allows, so a look at the distances
between equal word sequences leaves only short windows for the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.textcodes import blocks

RUN = "struct<start:bigint,length:bigint,period:bigint>"


def link_tree(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's link tree: each state's parent and longest length, and the state of each prefix.

    States count from 1, the root; 0 stands for none.
    """
    follow: list[dict[int, int]] = [{}, {}]
    link, length, prefixes, last = [0, 0], [-1, 0], [], 1
    for n, code in enumerate(codes, 1):
        new, state = len(link), last
        follow.append({})
        length.append(n)
        link.append(1)
        while state and code not in follow[state]:
            follow[state][code] = new
            state = link[state]
        if state:
            target = follow[state][code]
            if length[target] != length[state] + 1:
                copy = len(link)
                follow.append(follow[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state and follow[state].get(code) == target:
                    follow[state][code] = copy
                    state = link[state]
                target = copy
            link[new] = target
        last = new
        prefixes.append(new)
    return link, length, prefixes


def find_runs(codes: list[int], least: int, times: int) -> list[tuple[int, int, int]]:
    """All runs of a sequence: start, length and period, in order.

    A run has at least ``least`` members and ``times`` (two or more) periods.
    """
    up, length, prefixes = link_tree(codes)
    left, right, seen = [0] * len(up), [0] * len(up), [-1] * len(up)

    def rotate(x: int, y: int, z: int) -> None:
        """Put ``x`` in the place of its parent ``y``, whose parent is ``z``."""
        if left[z] == y:
            left[z] = x
        elif right[z] == y:
            right[z] = x
        else:
            seen[x] = seen[y]  # a segment's colour stands at its root
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        up[y], up[x] = x, z

    found: dict[tuple[int, int], int] = {}
    for at, state in enumerate(prefixes):
        below = 0
        while state:
            while True:  # splay the state to its segment's root
                y = up[state]
                if not y or (left[y] != state and right[y] != state):
                    break
                z = up[y]
                if z and (left[z] == y or right[z] == y):
                    if (left[z] == y) == (left[y] == state):
                        rotate(y, z, up[z])
                    else:
                        rotate(state, y, z)
                    rotate(state, up[state], up[up[state]])
                else:
                    rotate(state, y, z)
            before = seen[state]
            if before >= 0:
                period, common = at - before, length[state]
                if common >= (times - 1) * period and common + period >= least:
                    found[at - common - period + 1, period] = at
            deeper = right[state]
            if deeper:
                seen[deeper] = before
            right[state] = below
            below, state = state, up[state]
        seen[below] = at
    return sorted((start, end - start + 1, period) for (start, period), end in found.items())


def windows(codes: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Disjoint windows, start and end, that hold every run whole."""
    size = max(1, min(4, *(max(least, times * q) - q for q in range(1, least + 1))))
    n = len(codes) - size + 1
    if n < 2:
        return [(0, len(codes))] if len(codes) >= least else []
    grams = codes[:n].astype(np.uint64)
    for k in range(1, size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k : n + k].astype(np.uint64)
    order = np.argsort(grams, kind="stable")
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    again = order[same + 1]
    distance = again - order[same]
    by_place = np.argsort(again)
    again, distance = again[by_place], distance[by_place]
    while len(again):
        first = np.flatnonzero(np.diff(again, prepend=-2) != 1)
        counts = np.diff(first, append=len(again))
        longest = (counts + size - 1) // (times - 1)
        possible = distance <= np.repeat(longest, counts)
        if possible.all():
            found: list[tuple[int, int]] = []
            for start, count, period in zip(again[first].tolist(), counts.tolist(), longest.tolist(), strict=True):
                start, end = max(start - period, 0), start + count + size - 1
                while found and found[-1][1] > start:
                    start = min(start, found.pop()[0])
                found.append((start, end))
            return found
        again, distance = again[possible], distance[possible]
    return []


def runs_of(words: list[bytes], least: int, times: int) -> list[tuple[int, int, int]]:
    """The runs of a text's words: start, length and period, in order."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    return [
        (first + start, length, period)
        for first, end in windows(codes, least, times)
        for start, length, period in find_runs(codes[first:end].tolist(), least, times)
    ]


def _collapse(least: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"]):
                kept, runs, counts = [], [], [0]
                for k in range(last - first):
                    words = data[offsets[k] : offsets[k + 1]].tobytes().split()  # at the ASCII white space
                    found = runs_of(words, least, times)
                    if found:
                        gone = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in found:
                            gone[start + period] += 1
                            gone[start + length] -= 1
                        words = compress(words, np.cumsum(gone) == 0)
                        runs.extend(found)
                    kept.append(b" ".join(words))
                    counts.append(len(runs))
                columns = np.array(runs, np.int64).reshape(-1, 3).T
                structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), structs)
                texts = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, last - first), lists, texts], ["id", "runs", "kept_text"])

    return run


def collapse_runs(
    documents: DataFrame, least: int = 6, times: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Returns the id, ``runs`` (start, length and period in words, by start and period)
    and ``kept_text``, the words left, joined by one space. A run has at least
    ``least`` words and ``times`` periods. A null or blank text has no words. Repeated
    rows and ids are handled row by row; other columns are ignored. Memory grows with
    the longest repetitive stretch of one text, by about a kilobyte a word.
    """
    id_type = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(_collapse(least, times), f"id {id_type}, runs array<{RUN}>, kept_text string")
    return found.withColumnRenamed("id", id_column)


def longest_run(runs: Column) -> Column:
    """The longest run, of equal ones that with the smallest start and period; null if there is none."""
    largest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(largest.isNotNull(), F.struct((-largest["start"]).alias("start"), largest["length"].alias("length"), (-largest["period"]).alias("period")))


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document, the number of its runs, the longest one, and digests of all runs and of the words left."""
    lines = F.array_join(F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    longest = collapse_runs(documents).withColumn("longest", longest_run(F.col("runs")))
    return longest.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept_text").cast("binary"), 256).alias("collapsed_sha256"),
    )
