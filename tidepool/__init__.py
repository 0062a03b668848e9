"""A lakehouse on Spark: tables, shortcuts and change-record loading jobs.

The package turns a Spark session into a lakehouse with named tables in
schemas (:mod:`tidepool.catalog`), shortcuts that make external folders of
Parquet, ORC, CSV or JSON files queryable in place
(:mod:`tidepool.sources`), and the jobs that load, validate, merge and
summarize change records landing in those folders (:mod:`tidepool.plans`,
:mod:`tidepool.streaming`). All work is expressed with Spark's DataFrame API.
"""

from tidepool.catalog import Lakehouse

__all__ = ["Lakehouse"]
