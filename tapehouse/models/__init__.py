"""Models fitted on the cluster."""
