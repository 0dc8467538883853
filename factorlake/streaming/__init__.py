"""Incremental ingest as Structured Streaming queries.

Both jobs read a landing folder (or file) as a file stream, run with
``trigger(availableNow=True)`` and apply each micro-batch in ``foreachBatch``.
Progress lives in the query's checkpoint under the session's shared
``spark.checkpoint.dir``; a commit log beside the stored table makes each
micro-batch apply at most once, so a restart after any batch resumes where
it stopped and a replayed batch changes nothing.
"""
