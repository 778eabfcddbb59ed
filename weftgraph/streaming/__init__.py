"""Structured Streaming jobs: tables read as streams of rows, results kept
exactly once across restarts."""
