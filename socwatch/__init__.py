"""socwatch: battery telemetry analytics on Spark.

The package turns raw device CSV lines into typed samples, measures how
completely each device reported, and derives debounced charge and
discharge sessions (optionally split at parking gaps) in batch and in
Structured Streaming.  Sessions feed a typed session table and a
row/qualifier cell store.  A small word-count job covers the notes that
maintenance crews upload.

Layout:
    functions/  column expressions (field parsing, text formats)
    sources/    readers and writers (tables, raw lines, text, sinks)
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs, each a function of (spark, tables_dir)
    streaming/  stateful streaming jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
