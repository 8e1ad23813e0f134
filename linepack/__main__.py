"""Run one job from the command line.

    python -m linepack JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is a job function name (``python -m linepack --list`` prints them);
DATA_DIR holds the raw Parquet tables. With ``--out`` the result is written
there as Parquet, replacing earlier output; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from linepack.session import build_session


def job_functions() -> dict[str, object]:
    """Every public ``(spark, data_dir)`` job of the plans and streaming modules."""
    from linepack.plans import (clusters, companies, deliveries, exposure, jobs, lenient, models, outlook,
                                profiles, registry, risk, run_report, strict)
    from linepack.streaming import linking, registry as stream_registry, wells as stream_wells
    found = {}
    for module in (lenient, strict, profiles, risk, companies, registry, jobs, models, clusters,
                   exposure, run_report, outlook, deliveries,
                   stream_wells, stream_registry, linking):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m linepack")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = job_functions()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
