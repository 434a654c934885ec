"""Run one job from the command line.

    python -m reelrank JOB BASE [--out PATH] [--show N] [--set NAME=VALUE ...]

JOB is a job name (for example ``recommendations_with_titles``), BASE the
folder holding the Parquet tables.  With ``--out`` the result is written as
Parquet to PATH (which must not exist); otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import json

from reelrank.plans import catalog, data, ingest, model, report, streaming, training
from reelrank.session import job_session

MODULES = (catalog, data, ingest, model, report, streaming, training)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def setting(text: str) -> tuple[str, object]:
    """``k=20`` as a name and a number; what is no JSON stays text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="reelrank", description="Run one reelrank job.")
    parser.add_argument("job")
    parser.add_argument("base")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job, such as k=20 or path=/models/m1")
    args = parser.parse_args(argv)
    spark = job_session()
    df = find_job(args.job)(spark, args.base, **dict(map(setting, args.set)))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
