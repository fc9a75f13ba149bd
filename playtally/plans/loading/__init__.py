"""Jobs that load, export and inspect the event log, and their reference SQL."""
