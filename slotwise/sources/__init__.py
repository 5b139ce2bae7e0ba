"""Sources and sinks: stored tables, capture files, captured pages."""
