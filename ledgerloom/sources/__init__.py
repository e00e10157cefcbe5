"""Sources and sinks: raw landing tables, CSV landing folders, layer tables."""
