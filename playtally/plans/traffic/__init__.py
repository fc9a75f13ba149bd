"""Traffic source and fraud analytics jobs, and their reference SQL."""
