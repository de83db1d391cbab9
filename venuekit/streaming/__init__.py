"""Incremental jobs built on Structured Streaming.

All of them run with ``trigger(availableNow=True)``: each run processes what
has landed since the last run and stops, and the checkpoint records progress
so a stopped or failed run resumes without repeating or losing input.
Sources are never deleted.
"""
