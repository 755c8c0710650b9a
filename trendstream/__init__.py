"""Counting and trending on Spark.

Running, tumbling and sliding-window counts, rolling top-N ("what is trending
now"), mergeable rankings, keyed state that expires, status-feed ingestion,
simple text transforms and seeded load generators.  Every operator is a plain
function from DataFrames to a DataFrame built on Spark SQL; the stateful ones
also have Structured Streaming forms in :mod:`trendstream.streaming`.

Layout:

* :mod:`trendstream.sources` - declared table schemas, feed parsing, generators, sinks
* :mod:`trendstream.functions` - column-level helpers (time grid, text, tokens)
* :mod:`trendstream.operators` - counting, windows, ranking, expiry, sketches
* :mod:`trendstream.plans` - the jobs: table readers bound to operators, with CLIs
* :mod:`trendstream.streaming` - stream forms of the jobs
"""

__version__ = "0.1.0"
