"""Command line: run one job over a folder of tables and write its result as JSON lines.

    python -m coachlytics user_response_rates /data/coaching /data/out/rates \
        --param as_of="2024-12-15 12:00:00" --master "local[8]"

Parameters are passed to the job by keyword; values that read as integers
or booleans are converted, everything else stays text.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from coachlytics import jobs
from coachlytics.session import build_session
from coachlytics.sources.sinks import export_json


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"])


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m coachlytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding <table>.parquet for every table")
    parser.add_argument("output", help="folder to write the result to, as JSON lines")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master", default=None, help="Spark master, for runs outside a cluster")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master, shuffle_partitions=None)
    result = getattr(jobs, args.job)(spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    export_json(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
