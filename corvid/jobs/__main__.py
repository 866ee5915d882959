"""Command line: ``spark-submit -m corvid.jobs JOB INPUT... OUTPUT``.

Each job's positional arguments are its input and output locations, in the
order of the job function's parameters after the session."""

from __future__ import annotations

import argparse
import inspect

from corvid.jobs import batch
from corvid.session import build_session
from corvid.streaming.jobs import STREAM_JOBS, run_stream_job

JOBS = {name[:-4].replace("_", "-"): fn for name, fn in vars(batch).items()
        if name.endswith("_job") and callable(fn)}


def main(argv: list[str] | None = None) -> None:
    """Parse the job name and its locations, then run the job in a session
    built with the corvid defaults."""
    parser = argparse.ArgumentParser(prog="corvid.jobs", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, fn in sorted(JOBS.items()):
        params = [p for p in inspect.signature(fn).parameters.values()
                  if p.name != "spark" and p.default is inspect.Parameter.empty
                  and p.kind is not inspect.Parameter.KEYWORD_ONLY]
        job_parser = sub.add_parser(name, help=(fn.__doc__ or "").strip().split("\n")[0])
        for p in params:
            job_parser.add_argument(p.name)
        if "strict" in inspect.signature(fn).parameters:
            job_parser.add_argument("--strict", action="store_true")
    stream_parser = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument("in_folder")
    stream_parser.add_argument("out_root")
    stream_parser.add_argument("--continuous", action="store_true")
    stream_parser.add_argument("--files-per-batch", type=int, default=None)
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    if job == "stream":
        spark = build_session(f"corvid-stream-{args['name']}")
        run_stream_job(spark, args["name"], args["in_folder"], args["out_root"],
                                 continuous=args["continuous"], files_per_batch=args["files_per_batch"])
        if args["continuous"]:
            spark.streams.awaitAnyTermination()
        return
    fn = JOBS[job]
    spark = build_session(f"corvid-{fn.__name__}")
    fn(spark, **args)


if __name__ == "__main__":
    main()
