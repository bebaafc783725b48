"""Release pipeline: stage the indicators, validate them and promote passing runs to production."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.plans.catalog import Results, to_metric_rows
from skytally.plans.history import RUN, IndicatorHistory, compute_runs, runs_of
from skytally.plans.validation import (
    RELEASE_RULES,
    VALIDATION_REPORT_SCHEMA,
    ValidationRule,
    validate,
)
from skytally.runtime import files
from skytally.runtime.broadcast import broadcast_if_small
from skytally.runtime.scratch import materialize, materialize_all, scratch_scope
from skytally.schemas import ARRIVAL_FIELDS, FEED_FIELDS, build_schema
from skytally.sources.feed import as_flights, parse_feed_lines, filter_valid_records
from skytally.sources.lookups import Lookups
from skytally.storage.tables import Table


class StagingNotReadyError(RuntimeError):
    """Raised when a step starts before the previous step has completed."""


class Release:
    """Stage, check and promote steps that share only the staging directory and can rerun separately."""

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        feed_schema: StructType = FEED_FIELDS,
    ):
        self.spark = spark
        self.fields = feed_schema
        self.staged = IndicatorHistory(
            spark, staging_dir, build_schema(ARRIVAL_FIELDS, feed_schema)
        )
        self.report = Table(spark, f"{staging_dir}/report", VALIDATION_REPORT_SCHEMA)
        self._row_counts = f"{staging_dir}/_row_counts"
        self._checked = f"{staging_dir}/_checked"

    def run(
        self, lines_df: DataFrame, lookups: Lookups, production: IndicatorHistory
    ) -> DataFrame:
        """Run all three steps on a batch of feed lines and return the rules each run failed."""
        self.stage_delivery(lines_df, lookups)
        report_df = self.check()
        self.promote(production)
        return report_df.filter("n_failures > 0")

    def stage_delivery(self, lines_df: DataFrame, lookups: Lookups) -> None:
        """Stage one run per snapshot. For a late file, also pass its snapshot's other lines."""
        with scratch_scope():
            flights_df = materialize(
                as_flights(
                    filter_valid_records(parse_feed_lines(lines_df, self.fields))
                )
            )
            self.stage(compute_runs(flights_df, lookups), runs_of(lines_df))

    def stage(self, results: Results, runs_df: DataFrame) -> None:
        """Overwrite the staging tables. Results that do not match their schemas are rejected."""
        for marker_path in (self._checked, self._row_counts):
            files.write_text(self.spark, marker_path, "")
        with scratch_scope():
            results = materialize_all(self.spark, results)
            self.staged.overwrite(results, runs_df)
            files.write_text(
                self.spark, self._row_counts, json.dumps(_count_rows(results))
            )

    def check(self, rules: Sequence[ValidationRule] = RELEASE_RULES) -> DataFrame:
        """Reconcile the staged row counts, then write and return the validation report."""
        expected_counts = json.loads(self._completed(self._row_counts, "stage"))
        files.write_text(self.spark, self._checked, "")
        staged_results = self.staged.read()
        actual_counts = _count_rows(staged_results)
        if actual_counts != expected_counts:
            raise StagingNotReadyError(
                f"staging holds {actual_counts} rows instead of {expected_counts}; stage again"
            )
        self.report.overwrite(
            validate(
                self.staged.runs.read(), to_metric_rows(staged_results, [RUN]), rules
            )
        )
        files.write_text(self.spark, self._checked, "yes")
        return self.report.read()

    def promote(self, production: IndicatorHistory) -> None:
        """Copy each passing run to production in full, leaving other production runs unchanged."""
        self._completed(self._checked, "check")
        passing_runs_df = self.report.read().filter("run_passes").select(RUN).distinct()
        run_filter_df = broadcast_if_small(passing_runs_df)
        passing_results = {
            name: df.join(run_filter_df, RUN, "semi")
            for name, df in self.staged.read().items()
        }
        production.store(passing_results, passing_runs_df)

    def _completed(self, marker_path: str, step: str) -> str:
        content = files.read_text(self.spark, marker_path)
        if not content:
            raise StagingNotReadyError(f"the {step} step has not completed")
        return content


def _count_rows(results: Results) -> dict[str, int]:
    return dict(to_metric_rows(results).groupBy("indicator").count().collect())
