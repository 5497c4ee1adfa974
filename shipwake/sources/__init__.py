"""Sources and sinks: tables, the feed topic or its replay, archives and exports."""
