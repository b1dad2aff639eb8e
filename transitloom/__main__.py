"""Run one job on a feed folder and write its result.

    python -m transitloom list
    python -m transitloom route_timetables /data/feed /data/out/route_timetables --format parquet
    python -m transitloom route_timetables /data/feed /data/out/sunday --set day=20261220 --set routes=7301,7305
    python -m transitloom vehicle_positions /data/feed - --show 20 --set instants=28800,28830.5

Job names are those of ``transitloom.plans.jobs`` without the ``_job``
suffix. ``list`` also shows each job's parameters with their defaults, which
``--set`` changes; lists are separated by commas. ``-`` as the output shows
rows instead of writing. On a cluster, submit this module with the
cluster's session settings; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from transitloom.plans import jobs


def available() -> dict:
    return {
        name[: -len("_job")]: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if name.endswith("_job")
    }


def parameters(job) -> dict:
    """A job's parameters, beside the session and the feed folder, with their defaults."""
    return {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}


def parsed(text: str, default):
    """A parameter's value from its text, of the same kind as its default."""
    if isinstance(default, (tuple, list)):
        return [parsed(part, default[0] if default else "") for part in text.split(",")]
    if isinstance(default, (int, float)):
        number = float(text)
        return int(number) if number.is_integer() else number
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitloom", description="Run a transitloom job on a feed folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("feed_dir", nargs="?", help="folder of feed tables (Parquet or header CSV)")
    parser.add_argument("output", nargs="?", default="-", help="output path, or '-' to show rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when the output is '-'")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    args = parser.parse_args(argv)

    found = available()
    if args.job == "list":
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
            for parameter, default in parameters(fn).items():
                value = ",".join(map(str, default)) if isinstance(default, (tuple, list)) else default
                print(f"    {parameter}={'' if value is None else value}")
        return
    if args.job not in found or not args.feed_dir:
        parser.error(f"unknown job {args.job!r} or missing feed folder; try 'list'")
    known, chosen = parameters(found[args.job]), {}
    for setting in args.set:
        name, given, value = setting.partition("=")
        if name not in known or not given:
            parser.error(f"{args.job} has no parameter {setting!r}; it takes {', '.join(known) or 'none'}")
        chosen[name] = parsed(value, known[name])

    spark = (
        SparkSession.builder.appName(f"transitloom-{args.job}")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    result = found[args.job](spark, args.feed_dir, **chosen)
    if args.output == "-":
        result.show(args.show, truncate=False)
    else:
        result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
