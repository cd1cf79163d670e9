"""Caller-supplied SQL over the event log, with bound range parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    events: DataFrame,
    query: str,
    start: dt.date,
    end: dt.date,
    view: str = "events",
    **params,
) -> DataFrame:
    """Run ``query`` in Spark SQL with ``:start`` and ``:end`` bound as dates.

    ``events`` is visible to the query as the temporary view ``view``. Values
    are bound as parameters, never spliced into the text, so Catalyst sees
    literals it can fold and push into the scan.
    """
    events.createOrReplaceTempView(view)
    return spark.sql(query, args={"start": start, "end": end, **params})
