"""Run one job over a folder of tables: ``python -m statewright JOB TABLES_DIR``.

Prints the first rows of the result, or writes all of it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from statewright.plans.catalog import JOBS
from statewright.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statewright", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name; --list shows them")
    parser.add_argument("tables_dir", help="folder holding widget_events.parquet and the other tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the whole result as Parquet here")
    if argv is None and len(sys.argv) > 1 and sys.argv[1] == "--list":
        print("\n".join(sorted(JOBS)))
        return 0
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, extra_conf={"spark.ui.enabled": "false"})
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
