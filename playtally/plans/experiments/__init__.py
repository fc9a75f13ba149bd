"""A/B experiment jobs and their reference SQL."""
