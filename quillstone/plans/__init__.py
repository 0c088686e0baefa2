"""Complete multi-step jobs: the log report, the warehouse refresh, stored layouts and merges."""
