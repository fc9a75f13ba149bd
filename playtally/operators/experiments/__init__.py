"""A/B experiments: assignment, readouts, statistical tests and the rollout decision."""
