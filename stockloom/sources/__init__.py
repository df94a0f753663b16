"""Data sources and sinks: staging, stored tables, delimited files and scratch space."""
