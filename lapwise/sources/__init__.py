"""Sources and sinks: stored tables, landed JSON responses, CSV files and directories."""
