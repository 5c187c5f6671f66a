"""Command-line entry point for scheduled warehouse runs.

    spark-submit reelhouse/cli.py refresh --root /data/warehouse \\
        --csv ratings=/exports/ratings.csv --csv links=/exports/links.csv \\
        --csv ratings_small=/exports/ratings_small.csv --csv links_small=/exports/links_small.csv \\
        --table movie_metadata=/data/raw/movie_metadata.parquet --table credits=/data/raw/credits.parquet \\
        --table keywords=/data/raw/keywords.parquet

``refresh`` loads bronze, silver and gold in order and prints the report;
``bronze``, ``silver`` and ``gold`` run one layer.  A failed step raises, so the
scheduler sees a non-zero exit; published layers stay as they were.
Set ``spark.checkpoint.dir`` to shared storage when submitting to a cluster.
"""

from __future__ import annotations

import argparse
import os
import sys


def _pairs(values: list[str] | None) -> dict[str, str]:
    out = {}
    for v in values or []:
        name, _, path = v.partition("=")
        if not name or not path:
            raise SystemExit(f"expected NAME=PATH, got {v!r}")
        out[name] = path
    return out


def main(argv: list[str] | None = None) -> int:
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from reelhouse.plans.warehouse import Warehouse
    from reelhouse.session import build_session

    parser = argparse.ArgumentParser(prog="reelhouse")
    parser.add_argument("command", choices=["refresh", "bronze", "silver", "gold"])
    parser.add_argument("--root", required=True, help="warehouse root folder")
    parser.add_argument("--name", default="", help="prefix of the published gold view names")
    parser.add_argument("--csv", action="append", help="NAME=PATH of a headed CSV export")
    parser.add_argument("--table", action="append", help="NAME=PATH of a Parquet source table, or NAME=TABLE of the catalogue")
    args = parser.parse_args(argv)

    spark = build_session("reelhouse")
    wh = Warehouse(spark, args.root, args.name)
    if args.command == "refresh":
        report = wh.refresh(_pairs(args.csv), _pairs(args.table))
    elif args.command == "bronze":
        report = wh.load_bronze(_pairs(args.csv), _pairs(args.table))
    elif args.command == "silver":
        report = wh.load_silver()
    else:
        report = wh.publish_gold()
    report.show(report.count(), truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
