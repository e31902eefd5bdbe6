"""Continuous versions of the loads, built on Structured Streaming."""
