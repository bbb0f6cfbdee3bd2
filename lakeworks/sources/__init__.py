"""Sources and sinks: landed tables, JSON pages, stored tables and the serving sink."""
