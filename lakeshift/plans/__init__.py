"""Jobs a user runs: each reads a folder of tables and returns a DataFrame."""
