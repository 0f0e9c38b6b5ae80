"""DataFrame-to-DataFrame operators: ordered running values, windows, routing, change logs."""
