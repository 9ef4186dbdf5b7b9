"""tessera: a Spark-native engine that turns landed outside data into searchable, joinable tables.

Two families of jobs live here:

* the corpus pipeline: wiki XML dumps -> articles -> snapshot merges with a change feed ->
  markup cleaning (batch or Structured Streaming) -> overlapping chunks -> hashed embeddings ->
  similarity search, all as DataFrame plans;
* table-level lookups: company-registry, market-data and web-page requests answered for a whole
  table of requests at once with joins, windows and aggregations over landed tables.

Every operator is a plain function from DataFrames to a DataFrame (or a sink), so Catalyst sees
one declarative plan and no table data passes through the Spark driver.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so pandas UDFs and ``applyInPandas`` bodies
    reach the Python workers without the package being installed on every executor."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:  # pyspark absent: nothing to ship
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
