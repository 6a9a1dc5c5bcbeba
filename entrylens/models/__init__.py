"""Models trained on sessions and on the stored report."""
