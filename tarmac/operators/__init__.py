"""Generic change-log operators; column names are parameters."""
