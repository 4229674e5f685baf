"""Readers at the input edge of the jobs."""
