"""Multi-step batch jobs: extract loading, aggregates, data marts, alert
loading, feed merging, exploratory reports and synthetic data."""
