"""Command line for the two file jobs.

    python -m changeyard normalize --out OUT --key-cols 1 [--layout aligned] [--width 16] DIR [DIR ...]
    python -m changeyard monolith --out OUT [--format text|orc|parquet] [--positional] [--per-dir-schema] DIR [DIR ...]

The same module runs under ``spark-submit``; the session comes from the
submitting environment (master, checkpoint folder, shuffle settings).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession


def parse(argv: Sequence[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="changeyard")
    sub = p.add_subparsers(dest="job", required=True)
    n = sub.add_parser("normalize", help="normalize change files")
    n.add_argument("dirs", nargs="+", help="input directories, read in one scan")
    n.add_argument("--out", required=True, help="output folder; must not exist")
    n.add_argument("--key-cols", type=int, required=True, help="key cells at the start of an image")
    n.add_argument("--layout", choices=("midpoint", "aligned"), default="midpoint")
    n.add_argument("--width", type=int, default=None, help="record width; default: from the sidecar")
    n.add_argument("--infer-width", action="store_true", help="without --width, use the width that most records have")
    n.add_argument("--header-cols", type=int, default=4)
    n.add_argument("--format", choices=("csv", "orc", "parquet"), default="csv")
    n.add_argument("--single-file", action="store_true", help="write one file instead of many")
    n.add_argument("--sidecar", default="meta.csv", help="sidecar file name in each directory")
    m = sub.add_parser("monolith", help="flatten named extracts into one text column")
    m.add_argument("dirs", nargs="+", help="input directories, read in one scan")
    m.add_argument("--out", required=True, help="output folder; must not exist")
    m.add_argument("--format", choices=("text", "orc", "parquet"), default="text")
    m.add_argument("--positional", action="store_true", help="write a null as an empty field")
    m.add_argument("--per-dir-schema", action="store_true", help="name each directory's columns by its own sidecar")
    m.add_argument("--parallel", action="store_true", help="write many files instead of one")
    m.add_argument("--header-cols", type=int, default=2)
    m.add_argument("--sidecar", default="meta.dat", help="sidecar file name in each directory")
    return p.parse_args(list(argv))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = spark or SparkSession.builder.appName(f"changeyard-{args.job}").getOrCreate()
    if args.job == "normalize":
        from changeyard.plans.normalize import normalize_changes

        normalize_changes(
            spark, args.dirs, args.out, key_cols=args.key_cols, layout=args.layout, width=args.width,
            sidecar_name=args.sidecar, header_cols=args.header_cols,
            fmt=args.format, single_file=args.single_file, infer_width=args.infer_width,
        )
    else:
        from changeyard.plans.monolith import monolith_export

        monolith_export(
            spark, args.dirs, args.out, fmt=args.format, single_file=not args.parallel,
            null_as="" if args.positional else None, per_dir_schema=args.per_dir_schema,
            sidecar_name=args.sidecar, header_cols=args.header_cols,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
