"""A small landing zone made up for tests: feeds, sidecars, landings and lines as tables."""

from __future__ import annotations

import datetime as dt

HEADER = ["commit_ts", "txn_id", "op", "user_id"]
ACCOUNT = ["acct_id", "holder_name", "status", "open_date", "balance", "branch_code"]
ADDRESS = ["acct_id", "addr_seq", "line1", "line2", "city", "region", "postcode", "country", "valid_from", "valid_to", "kind"]
PREFERENCE = ["acct_id", "pref_code", "value", "source", "updated_by"]
CHANGE_FEEDS = {1: ("acct", ACCOUNT, 1), 2: ("addr", ADDRESS, 2), 3: ("pref", PREFERENCE, 2)}


def change(ts: str, txn: int, op: str, before: list | None = None, after: list | None = None, size: int = 6) -> str:
    """One raw record; images may be shorter than the feed's, the rest is null."""
    cells = [c for image in (before, after) for c in [*(image or []), *[None] * (size - len(image or []))]]
    return "|".join([ts, str(txn), op, "etl", *["" if c is None else f'"{c}"' for c in cells]])


def write_zone(spark, folder: str, changes: dict[int, list[list[str]]], extracts: dict[int, dict[str, tuple[str, list[str]]]] | None = None) -> None:
    """``changes`` holds each change feed's files; ``extracts`` each extract's directories with names and lines."""
    feeds, sidecars, landings, change_lines, extract_lines = [], [], [], [], []
    noon = dt.datetime(2026, 3, 20, 12)
    for feed_id, (table, names, keys) in CHANGE_FEEDS.items():
        feeds.append((feed_id, table, "change", "|", 4, len(names), keys, [f"cdc/{table}"], "meta.csv"))
        columns = [*HEADER, *(f"bef_{n}" for n in names), *names]
        sidecars.append((feed_id, feed_id, f"cdc/{table}", "meta.csv", "name|type\n" + "".join(f"{n}|V\n" for n in columns)))
        for lines in changes.get(feed_id, []):
            file_id = len(landings) + 1
            landings.append((file_id, feed_id, f"cdc/{table}", f"f{file_id}.csv", noon + dt.timedelta(hours=file_id)))
            change_lines += [(file_id, n, line) for n, line in enumerate(lines, 1)]
    for feed_id, dirs in (extracts or {}).items():
        width = len(next(iter(dirs.values()))[0].split(","))
        feeds.append((feed_id, {5: "branch", 6: "agent"}[feed_id], "extract", ",", 2, (width - 2) // 2, None, list(dirs), "meta.dat"))
        for d, (names, lines) in dirs.items():
            file_id = len(landings) + 1
            sidecars.append((100 + file_id, feed_id, d, "meta.dat", names + "\n"))
            landings.append((file_id, feed_id, d, f"f{file_id}.csv", noon + dt.timedelta(hours=file_id)))
            extract_lines += [(file_id, n, line) for n, line in enumerate(lines, 1)]
    feed_columns = "feed_id bigint, source_table string, record_kind string, delimiter string, header_cols int, image_cols int, key_cols int, dirs array<string>, sidecar_name string"
    tables = {
        "feeds": (feeds, feed_columns),
        "sidecars": (sidecars, "sidecar_id bigint, feed_id bigint, dir string, file_name string, body string"),
        "landings": (landings + landings[:1], "file_id bigint, feed_id bigint, dir string, file_name string, landed_at timestamp"),
        "change_lines": (change_lines, "file_id bigint, line_no int, line string"),
        "extract_lines": (extract_lines, "file_id bigint, line_no int, line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
