"""Result container for jobs with multiple outputs."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from emberline.plans.concurrency import run_concurrently
from emberline.plans.lineage import new_scratch_path
from emberline.sources.sinks import write_json, write_parquet


class Savable(Protocol):
    def save(self, path: str, overwrite: bool = False) -> None: ...


@dataclass(frozen=True)
class Study:
    """A job's main table, along with its summary reports, fitted models and additional tables.

    Reports and tables are lazy, so they are computed only when saved or read.
    """

    rows: DataFrame
    reports: Mapping[str, DataFrame] = field(default_factory=dict)
    models: Mapping[str, Savable] = field(default_factory=dict)
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_parts(self, parts: Mapping[str, "Study"]) -> "Study":
        """Return a copy that includes the reports, models and additional tables of ``parts``, keyed as ``PART/NAME``."""
        reports = dict(self.reports)
        models = dict(self.models)
        tables = dict(self.tables)
        for part, study in parts.items():
            reports |= {
                f"{part}/{name}": report for name, report in study.reports.items()
            }
            models |= {f"{part}/{name}": model for name, model in study.models.items()}
            tables |= {f"{part}/{name}": table for name, table in study.tables.items()}
        return Study(self.rows, reports, models, tables)

    def deliver(self, output: str | None = None, overwrite: bool = False) -> DataFrame:
        """Write ``reports/NAME`` as JSON, ``tables/NAME`` as Parquet and ``models/NAME``, and return the main table.

        Paths are relative to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
        """
        spark = self.rows.sparkSession
        output = output or new_scratch_path(spark, "study")
        report_writes = [
            partial(write_json, df, f"{output}/reports/{name}", overwrite)
            for name, df in self.reports.items()
        ]
        model_writes = [
            partial(model.save, f"{output}/models/{name}", overwrite)
            for name, model in self.models.items()
        ]
        table_writes = [
            partial(write_parquet, df, f"{output}/tables/{name}", overwrite)
            for name, df in self.tables.items()
        ]
        run_concurrently(spark, model_writes + table_writes + report_writes)
        return self.rows
