"""Revenue and payer analytics jobs, and their reference SQL."""
