"""Data sources and sinks: tables, CSV deliveries, snapshots and stored histories."""
