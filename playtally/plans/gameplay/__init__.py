"""Game system and audit jobs and their reference SQL."""
