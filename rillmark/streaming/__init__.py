"""Structured Streaming versions of the operators, and utilities for running streaming jobs."""
