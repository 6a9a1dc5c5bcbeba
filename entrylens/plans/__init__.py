"""Restartable batch jobs that read a source and write tables."""
