"""Run ad hoc SQL queries against the enriched flights."""

from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.sql import DataFrame

from skytally.operators.cleaning import active_flights


def run_sql(
    enriched: DataFrame,
    statement: str,
    args: Mapping[str, Any] | None = None,
    enriched_view: str = "enriched_flights",
    active_view: str = "active_flights",
) -> DataFrame:
    """Run a SQL statement against temporary views of all enriched rows and of airborne rows.

    ``args`` binds named parameters such as ``:airline``. The views exist only while Spark resolves
    the statement, and the result remains usable after they are dropped. If a temporary view with
    either name already exists, the call fails without replacing it.
    """
    spark = enriched.sparkSession
    with ExitStack() as stack:
        for view_name, df in (
            (enriched_view, enriched),
            (active_view, active_flights(enriched)),
        ):
            df.createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
        return spark.sql(statement, args=dict(args or {}))
