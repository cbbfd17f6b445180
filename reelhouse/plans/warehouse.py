"""Storage layout for the hourly job's output: snapshots, marts and quality gate history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from reelhouse.functions.times import timestamp_ntz_literal
from reelhouse.marts.build import FEATURED_TITLE, MartStore
from reelhouse.quality.gate import GateResult
from reelhouse.schema import BIGINT, TEXT, TIMESTAMP, struct_of
from reelhouse.sources.folder import ParquetFolder
from reelhouse.storage.tables import read_or_empty

_HISTORY_SCHEMA = struct_of(
    checked_at=TIMESTAMP,
    table_name=TEXT,
    check_name=TEXT,
    violations=BIGINT,
    status=TEXT,
    gate_passed=BooleanType(),
)


@dataclass(frozen=True)
class Warehouse:
    """The warehouse datasets stored under one root path."""

    spark: SparkSession
    root: str
    featured_title: str = FEATURED_TITLE

    @property
    def landing(self) -> ParquetFolder:
        """The latest source table snapshots, whether or not they passed the quality gate."""
        return ParquetFolder(self.spark, f"{self.root}/snapshots")

    @property
    def marts(self) -> MartStore:
        """The marts built from the last load that passed the quality gate."""
        return MartStore(self.spark, f"{self.root}/marts", self.featured_title)

    def record(self, gate_result: GateResult, checked_at: datetime) -> None:
        """Append a gate result to the history, which shows when and why the marts went stale."""
        checks_df = gate_result.report(self.spark).withColumn(
            "checked_at", timestamp_ntz_literal(checked_at)
        )
        checks_df.coalesce(1).write.mode("append").parquet(f"{self.root}/gate_history")

    def gate_history(self) -> DataFrame:
        """Read the quality gate history, with one row per recorded run and check."""
        return read_or_empty(self.spark, f"{self.root}/gate_history", _HISTORY_SCHEMA)

    def create_views(self) -> None:
        """Register temp views for `spark.sql`: the marts, `snapshot_<table>` and `gate_history`."""
        views = {
            **{f"snapshot_{name}": df for name, df in self.landing.snapshots().items()},
            **(self.marts.read_all() if self.marts.exists() else {}),
            "gate_history": self.gate_history(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
