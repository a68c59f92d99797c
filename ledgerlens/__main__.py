"""Run one job from the command line.

    python -m ledgerlens JOB DATA_DIR [--result PATH] [--show N] [--master URL]

Without ``--result`` the first N rows are printed; with it the whole result is
written there as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens import jobs
from ledgerlens.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run one ledgerlens job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("data_dir", help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("--result", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.result:
        df.write.mode("overwrite").parquet(args.result)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
