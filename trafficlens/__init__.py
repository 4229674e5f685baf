"""trafficlens: log, web-traffic and order-stream analytics on Apache Spark.

The library is a set of functions from DataFrames to DataFrames, grouped as

* ``functions`` - column expressions (parsers, decoders, key builders);
* ``operators`` - reusable relational building blocks (arrival-order scans,
  event-time windows with late-row handling, range joins, stateful kernels);
* ``sources`` / ``sinks`` - readers and writers at the edges of a job;
* ``plans`` - the analytics jobs themselves, each a function of a Spark
  session and the folder that holds its input tables;
* ``streaming`` - Structured Streaming forms of the jobs.
"""

__version__ = "0.1.0"
