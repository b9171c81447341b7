"""Sources and sinks: stored tables, export files and report outputs."""
