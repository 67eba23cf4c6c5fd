"""Start a job that writes its tables: ``python -m grainlens JOB ARGUMENT...``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from grainlens.plans import ingest, lookups, panel
from grainlens.session import build_session

# The arguments of a job are those of its function, after the session.
JOBS = {
    "clean-market": ingest.run_clean_market_job,
    "landed-market": ingest.run_landed_market,
    "clean-weather": ingest.run_clean_weather_job,
    "price-export": ingest.run_clean_price_export_job,
    "trading-days": ingest.run_fill_trading_days,
    "production-sheet": ingest.run_clean_production_workbook,
    "production-workbooks": ingest.run_load_production_workbooks,
    "location-cache": ingest.run_update_location_cache,
    "feature-table": panel.run_build_feature_table,
    "live-snapshot": lookups.run_live_snapshot,
    "arrival-alerts": lookups.run_alert_on_arrival,
}


def main(words: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="grainlens", description="Jobs that write tables.")
    jobs = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in JOBS.items():
        summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
        job = jobs.add_parser(name, help=summary, description=summary)
        for argument in list(inspect.signature(function).parameters)[1:]:
            job.add_argument(argument)
    if not (words := sys.argv[1:] if words is None else words):
        parser.print_help()
        return
    given = vars(parser.parse_args(words))
    name = given.pop("job")
    result = JOBS[name](build_session(f"grainlens {name}"), **given)
    print(f"{name}: done" if result is None else f"{name}: {result}")


if __name__ == "__main__":
    main()
