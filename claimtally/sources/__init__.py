"""Data sources and sinks: input tables, stored tables, the catalog and CSV extracts."""
