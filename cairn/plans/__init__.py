"""Models, reports, builds and the jobs that run them over raw tables."""
