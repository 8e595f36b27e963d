"""Sources and sinks: table readers, pitcher scans and the stored pitch tables."""
