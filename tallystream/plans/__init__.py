"""Jobs over the landed tables: one function per query, each taking (spark, folder).

``folder`` holds the landed tables as ``<name>.parquet``. Every job reads whole tables and
returns a DataFrame; nothing is collected.
"""
