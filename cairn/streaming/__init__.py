"""Incremental and streaming jobs with restartable state."""
