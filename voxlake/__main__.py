"""Run one job over a data root and write its result.

    python -m voxlake event_reports.minute_stats /data/tts /out/minute_stats
    python -m voxlake streams.stream_dashboard /data/tts /out/dashboard --format json

The job is ``<module>.<function>`` inside ``voxlake.plans``. Without a Spark
master in the environment the job runs locally on all cores.
"""

from __future__ import annotations

import argparse
import importlib

from voxlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m voxlake", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", help="job as <module>.<function> in voxlake.plans")
    ap.add_argument("root", help="folder holding the tables as <name>.parquet")
    ap.add_argument("out", help="where to write the result")
    ap.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args(argv)
    module, func = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"voxlake.plans.{module}"), func)
    spark = build_session(args.master)
    job(spark, args.root).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
