"""Run one job from the command line and print or save its result.

    python -m tidemark table_jobs.save_versioned /data/folder
    python -m tidemark ingest_jobs.ingest_log_batch /data/folder --out /data/reports/ingest --master local[8]

The job is ``<module>.<function>`` of ``tidemark.plans`` (or ``tidemark.streaming``);
it receives the session and the data folder.
"""

from __future__ import annotations

import argparse
import importlib

from tidemark.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("job", help="<module>.<function>, for example table_jobs.save_versioned")
    parser.add_argument("data", help="folder holding one Parquet table per input")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared work folder (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    module = None
    for package in ("tidemark.plans", "tidemark.streaming"):
        try:
            module = importlib.import_module(f"{package}.{module_name}")
            break
        except ModuleNotFoundError:
            continue
    if module is None or not hasattr(module, function_name):
        parser.error(f"no job {args.job}")
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, extra=extra)
    result = getattr(module, function_name)(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
