"""Sources: landed tables, the start-up topic (batch and stream) and line files."""
