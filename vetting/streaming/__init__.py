"""Structured Streaming versions of the checks and dashboard jobs.

Each job reads a table folder as a file stream, keeps its progress and state
in a checkpoint folder, and runs with ``trigger(availableNow=True)``: it
processes what has arrived and stops.  Starting it again with the same
checkpoint resumes after the last committed micro-batch, so a stop or a lost
executor neither loses nor repeats input.
"""
