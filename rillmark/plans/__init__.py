"""Utilities for distributing work across the cluster and inspecting the resulting query plans."""
