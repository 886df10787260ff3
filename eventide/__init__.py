"""eventide: event analytics on Spark.

Plain functions from DataFrames to DataFrames, grouped by concern:

* ``sources``   -- readers that turn raw tables, files and logs into typed frames
* ``functions`` -- column expressions (URL, JSON, text, number formatting)
* ``operators`` -- table-level jobs: windows, sequences, change data capture,
  tracking, links, messaging, graphs
* ``streaming`` -- Structured Streaming forms of the jobs that run continuously
* ``sinks``     -- writers: exports, catalog tables, upserts, topics
* ``plans``     -- the jobs bound to a folder of input tables, one function per job
"""

__version__ = "0.1.0"
