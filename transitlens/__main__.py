"""Run one report as a script and write its result as Parquet.

    python -m transitlens <report> <tables_dir> <out_dir> [--cores N] [--replace]

``out_dir`` must not exist unless ``--replace`` asks to replace it.  The
session is released at the end, also after a failure.
"""

from __future__ import annotations

import argparse
import sys

from transitlens.plans import catalog
from transitlens.session import local_session


def reports() -> list[str]:
    return sorted(n for n, f in vars(catalog).items() if callable(f) and not n.startswith("_")
                  and getattr(f, "__module__", "") == catalog.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m transitlens", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=reports())
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--cores", default="*")
    parser.add_argument("--replace", action="store_true", help="replace out_dir if it exists")
    args = parser.parse_args(argv)
    spark = local_session(app_name=f"transitlens-{args.report}", cores=args.cores)
    try:
        mode = "overwrite" if args.replace else "errorifexists"
        getattr(catalog, args.report)(spark, args.tables_dir).write.mode(mode).parquet(args.out_dir)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
