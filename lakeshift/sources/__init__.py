"""Sources and sinks: CSV lines and files, lake tables, JDBC warehouses, keyed tables."""
