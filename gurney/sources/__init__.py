"""Sources and sinks: explicit-schema table scans, CSV, page archives, map features, stores."""
