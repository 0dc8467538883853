"""factorlake: an equity factor and stock-selection engine on Spark.

The package turns landed market data (daily bars, index levels, index
membership snapshots, quarterly statements and graded news) into

* a gap-free daily panel per stock with market liquidity and breadth,
* a labelled daily factor table, and
* monthly walk-forward stock picks, their performance and rotated pools.

Everything is a function from DataFrames to DataFrames.  ``sources`` reads
and cleans landed tables, ``functions`` holds column-expression helpers,
``operators`` holds the relational building blocks, ``plans`` wires them
into jobs over a folder of tables, and ``streaming`` holds the incremental
ingest jobs.
"""

__version__ = "0.1.0"
