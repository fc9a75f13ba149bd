"""Event file readers and the persisted tables that jobs write to."""
