"""Sinks: CSV, labelled taps, a message topic, a key-value hash, a search index, a relational
table, and idempotent landing tables. Writers that need a client take a factory, called once
per partition on the executors, so connections are reused within a partition and nothing
passes through the Spark driver."""
