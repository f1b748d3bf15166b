"""Sources and sinks: feed file scans, warehouse table versions and exports."""
