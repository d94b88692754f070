"""shoppulse: real-time shop analytics on Spark DataFrames and Structured Streaming.

The package turns the raw inputs of a shop's app and order systems -- app-log topic
records, order topic records and the shop database's change feed -- into the numbers
a shop team watches: daily active devices, new devices, each device's first launch
of the day, and order value per day and hour.

Layout:

* ``functions`` -- column expressions (JSON classification and typed field access,
  local dates and hours in a fixed UTC offset, micro-batch cuts).
* ``sources`` -- readers for the raw tables and topic-like streams, with fixed schemas.
* ``operators`` -- DataFrame -> DataFrame transformations (parsing, routing,
  first-launch deduplication, admissions state, counts, order value, change feed).
* ``sinks`` -- replay-safe writers: per-batch directories, folded tables, offsets.
* ``streaming`` -- Structured Streaming jobs built from the same operators.
* ``plans`` -- reports and the catalog of runnable jobs over a folder of tables.
"""

__version__ = "0.1.0"
