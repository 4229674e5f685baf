"""Writers at the output edge of the jobs."""
