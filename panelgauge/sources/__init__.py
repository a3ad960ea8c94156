"""Data sources and sinks: input tables, the remote service, the warehouse and JDBC."""
