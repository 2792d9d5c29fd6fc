"""Run one job and write its result.

    python -m gleaner gleaner.plans.logs:log_request_summary --data DIR --out PATH \\
        [--format parquet|csv|json] [--param name=json-value ...] [--show N]

or submit this file to a cluster with ``spark-submit``. The job is named as
``module:function``; parameters are JSON values (``--param year=2002``,
``--param 'patterns=["/api/v2/"]'``). Without ``--out`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import json

from gleaner.session import build_session


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        name, _, raw = item.partition("=")
        try:
            params[name] = json.loads(raw)
        except json.JSONDecodeError:
            params[name] = raw
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gleaner", description="Run one gleaner job.")
    parser.add_argument("job", help="module:function, e.g. gleaner.plans.logs:log_request_summary")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists")
    parser.add_argument("--param", action="append", default=[], help="name=json-value")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(module_name), func_name)
    spark = build_session()
    result = job(spark, args.data, **parse_params(args.param))
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        from gleaner.sources.csv import csv_sink
        csv_sink(result, args.out, args.mode)
    elif args.format == "json":
        result.write.mode(args.mode).json(args.out)
    else:
        result.write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
