"""tallystream: keyed event analytics on Spark DataFrames, for batch and Structured Streaming.

The library decodes app start-up logs landed from a message topic, text lines and
``"key epoch_ms"`` socket lines; routes and merges them; computes word counts, running
totals and retract change logs; aggregates over tumbling, sliding, session and count
windows; and writes to CSV, a message topic, a key-value hash, a search index and a
relational table.

Every operator is a plain function from DataFrame to DataFrame. Order-dependent operators
(running totals, count windows, change logs, watermark lateness) take the arrival order as
explicit columns, because a DataFrame has no order of its own.
"""

__version__ = "0.1.0"
