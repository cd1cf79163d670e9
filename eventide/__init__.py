"""eventide: app event analytics on Apache Spark.

The library turns a shopping app's raw event export (one row per event, nested
key/value parameters, daily shards) into the dashboard's report tables: daily
sessions and first launches, home marketing clicks, shopping actions per
session, search-method mix, daily purchases and top banners.

Everything is expressed with the DataFrame API so that Catalyst can prune
shards, push filters into the Parquet scan and combine aggregates map-side.

Subpackages:

* ``sources``   - reading the event export and storing report tables
* ``functions`` - column builders (parameter lookup, dates, amounts, rules)
* ``operators`` - DataFrame -> DataFrame building blocks of the reports
* ``plans``     - the reports, the refresh job and runnable jobs per table folder
* ``streaming`` - Structured Streaming versions of the mailed reports
"""

from eventide.schema import EVENT_SCHEMA, EXPORT_SCHEMA, PARAMS_TYPE

__all__ = ["EVENT_SCHEMA", "EXPORT_SCHEMA", "PARAMS_TYPE"]
