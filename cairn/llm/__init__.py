"""Operators that prepare text for training language models.

Every operator takes and returns DataFrames; work inside a task runs on Arrow batches with
numpy, and everything that must meet across documents is shuffled and grouped by Spark.
"""
