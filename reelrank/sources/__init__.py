"""Sources and sinks: stored tables, raw loader files and the service log."""
