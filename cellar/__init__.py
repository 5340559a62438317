"""cellar: change capture, replication and reconciliation of wide-column tables on Spark.

The library is a set of functions from DataFrames to DataFrames (and Structured
Streaming queries) that replay versioned cell logs, assemble and route shipped
change batches, decode fixed-width delta feeds, apply row changes to keyed
tables, snapshot and verify replicas, and run the classic word-count and sort
jobs.  Everything runs as Spark SQL plans; see README.md for the module map.
"""

__version__ = "0.1.0"
