"""lamina: layered-warehouse analytics on Spark.

The package turns raw landing tables of an express-delivery network and a
retail app (change envelopes, snapshots, JSON app logs) into cleaned facts,
daily and trailing-window summaries and reports, using the DataFrame API so
that Catalyst plans every step.

Layout:
    sources    readers, writers, keyed merges, report publishing, JDBC, HTML
    functions  column expressions: time parsing, masking, validation
    operators  reusable DataFrame operators (changes, windows, SCD2, ...)
    plans      the warehouse models, one module per subject area
    streaming  Structured Streaming jobs over the change and app logs
"""

__version__ = "0.1.0"
