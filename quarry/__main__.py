"""Run one job over a folder of tables from the command line.

    python -m quarry corpus_term_preview /data/tables
    python -m quarry traffic_kmeans_sweep /data/tables --out /data/results/sweep --master yarn

Without ``--out`` the first rows are printed; with it the result is written
as parquet. ``--explain`` prints the formatted physical plan instead. Jobs
that fit models or write tables do that work before a plan exists.
"""

from __future__ import annotations

import argparse
import inspect

from quarry.plans import corpus, cover, streams, traffic


def _is_job(fn) -> bool:
    """Functions of (spark, tables_dir) whose other parameters have defaults."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


JOBS = {
    name: fn
    for module in (corpus, cover, traffic, streams)
    for name, fn in vars(module).items()
    if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one job over a folder of parquet tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as parquet instead of printing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    args = parser.parse_args(argv)

    from quarry.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)


if __name__ == "__main__":
    main()
