"""Data sources and sinks: CSV exports, input tables and the data lake."""
