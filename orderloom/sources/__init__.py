"""Data sources and sinks: the landing folder, stored tables, scratch space and JDBC."""
