"""Catalogue of runnable jobs and a command line to run one.

Every public function of the ``tempora.plans`` modules whose parameters
start with ``(spark, sf_dir)`` is a job. Run one and write its result:

    python -m tempora.jobs top_n_urls_ranked --data /data/events --out /data/out/top_urls
    python -m tempora.jobs --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ["clicks", "lateness", "scores", "students", "text", "logins", "orders",
                "actions", "correlate", "routing", "topic", "changelog", "streams"]


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    jobs: dict[str, Callable[..., DataFrame]] = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tempora.plans.{name}")
        for fn_name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fn_name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "sf_dir"]:
                jobs[fn_name] = fn
    return jobs


def run(spark: SparkSession, job: str, data_dir: str, out: str, fmt: str = "parquet") -> None:
    """Run ``job`` over the tables in ``data_dir`` and replace ``out`` (jobs
    with several output tables write them under ``out`` themselves)."""
    fn = catalogue()[job]
    if "target" in inspect.signature(fn).parameters:
        fn(spark, data_dir, target=out)
        return
    result = fn(spark, data_dir)
    if not isinstance(result, DataFrame):
        raise TypeError(f"{job} does not return a single table")
    result.write.mode("overwrite").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output table path")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    from tempora.session import build_session
    spark = build_session(app=f"tempora-{args.job}")
    run(spark, args.job, args.data, args.out, args.format)


if __name__ == "__main__":
    main()
