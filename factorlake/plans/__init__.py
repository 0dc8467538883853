"""Jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed tables (one
Parquet dataset per table, see :class:`factorlake.sources.tables.LandedTables`)
and returns a DataFrame.  Jobs that publish a table write it under the
session's output folder (``spark.factorlake.output.dir``, else the warehouse)
in a fresh run folder, or under ``out`` when given.
"""
