"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files tallyframe.zip tallyframe/__main__.py peak_hours /data/tables /out/peak_hours
    python -m tallyframe --list

Job names are the ``*_job`` functions of the ``plans`` modules without the
suffix, plus the streaming jobs.  The output folder must not exist.
"""

from __future__ import annotations

import argparse
import os
import sys

from tallyframe.plans import accounts, loads, models, reports, retail, reviews, taxi, text, transit
from tallyframe.session import build_session
from tallyframe.streaming import jobs as streaming_jobs

STREAMING = ["stream_peak_hours", "stream_zone_hourly_windows", "stream_word_frequencies",
             "stream_reviews_per_month", "stream_stop_departures", "stream_trip_ingest"]


def available_jobs() -> dict:
    found = {}
    for module in (taxi, transit, retail, accounts, reviews, text, loads, models, reports):
        for attr in dir(module):
            if attr.endswith("_job"):
                found[attr[:-4]] = getattr(module, attr)
    for name in STREAMING:
        found[name] = getattr(streaming_jobs, name)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and a new output folder")
    spark = _session()
    jobs[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)
    return 0


def _session():
    """Under spark-submit (a JVM gateway is already running) the submitted
    master and settings are kept; otherwise a local session is made."""
    return build_session(None if os.environ.get("PYSPARK_GATEWAY_PORT") else "local[*]")


if __name__ == "__main__":
    sys.exit(main())
