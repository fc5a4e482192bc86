"""Command line: ``python -m rillet JOB --input DIR --output DIR``.

Runs one batch job over the input tables and writes its result table.  A
streaming job takes ``--checkpoint DIR`` too and keeps its target, ``--output``,
current.  Job ``enrich_files`` reads JSON lines from ``--input`` and delimited
text from ``--dimension``.  With
``spark-submit`` the session comes from the cluster configuration; run
directly, it starts a local session.
"""

from __future__ import annotations

import argparse

from rillet.plans.jobs import STREAMS, available_jobs, run_job, run_stream
from rillet.plans.queries import enrich_files
from rillet.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillet", description=__doc__)
    parser.add_argument("job", help="one of: " + ", ".join([*available_jobs(), *STREAMS, "enrich_files"]))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder receiving <job>/ result tables")
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    parser.add_argument("--checkpoint", help="folder with the progress of a streaming job")
    parser.add_argument("--dimension", help="folder with the delimited dimension of enrich_files")
    parser.add_argument("--delimiter", default=",", help="field delimiter of enrich_files")
    args = parser.parse_args(argv)
    needed = "checkpoint" if args.job in STREAMS else "dimension" if args.job == "enrich_files" else "output"
    if not getattr(args, needed):
        parser.error(f"{args.job} needs --{needed}")
    spark = build_session(f"rillet-{args.job}", args.master)
    if args.job in STREAMS:
        run_stream(spark, args.job, args.input, args.output, args.checkpoint)
    elif args.job == "enrich_files":
        enrich_files(spark, args.input, args.dimension, args.output, args.delimiter)
    else:
        print(run_job(spark, args.job, args.input, args.output))


if __name__ == "__main__":
    main()
