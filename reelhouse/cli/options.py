"""CLI options shared by multiple commands."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path
from typing import Any

from reelhouse.marts.build import FEATURED_TITLE
from reelhouse.quality.gate import INSERT_ONLY_GATE, REPLAYING_GATE
from reelhouse.schema import TABLES
from reelhouse.streaming.job import DEFAULT_TRIGGER_INTERVAL

# A flag and its keyword arguments for `add_argument`.
Option = tuple[str, dict[str, Any]]


def option(flag: str, help_text: str, **settings: Any) -> Option:
    return flag, {"help": help_text, **settings}


def required(flag: str, help_text: str, **settings: Any) -> Option:
    return option(flag, help_text, required=True, **settings)


def store_option(flag: str) -> Option:
    return required(flag, "folder with one <table>.parquet per table, or a JDBC URL")


def timestamp(text: str) -> datetime:
    """Parse an ISO timestamp in the warehouse's time zone, or 'now' as the current UTC time."""
    if text == "now":
        return datetime.now(timezone.utc).replace(tzinfo=None)
    return datetime.fromisoformat(text)


FEED = required("--feed", "Parquet files of the change feed")
SNAPSHOTS = required("--snapshots", "folder of the snapshots")
TARGET = required("--target", "folder that the job keeps its output in")
WAREHOUSE = required("--warehouse", "the target of hourly-refresh")
TABLE_LIST = required(
    "--tables", "source tables", nargs="+", choices=TABLES, metavar="TABLE"
)
OUTPUT = option("--output", "new folder to write the result to, instead of showing it")
TITLE = option("--title", "film of the specific_movie mart", default=FEATURED_TITLE)
CONNECTIONS = option(
    "--connections", "JSON file that maps JDBC URLs to their options", type=Path
)
RUN_TIME = option(
    "--run-time",
    "extraction time to stamp, or 'now'; leave out if the source rows carry extracted_at",
    type=timestamp,
)
LOG = required("--log", "the target of change-sync, or the change feed itself")
GATE_OPTIONS = (
    LOG,
    option(
        "--replay-log",
        "reconcile with the replayed log; needed for sources that update or delete rows",
        dest="gate",
        action="store_const",
        const=REPLAYING_GATE,
        default=INSERT_ONLY_GATE,
    ),
)
TRIGGER_OPTIONS = (
    option("--every", "interval between batches", default=DEFAULT_TRIGGER_INTERVAL),
    option(
        "--once", "catch up, then stop", dest="every", action="store_const", const=None
    ),
)
