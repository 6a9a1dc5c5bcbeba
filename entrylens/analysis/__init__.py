"""Exact analyses of sessions, pages, campaigns, visitors and the stored report."""
