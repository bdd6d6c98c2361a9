"""Cross-workload metrics."""
