"""Readers for the hit export and raw feed, and writers for result tables."""
