"""Structured Streaming jobs: request intake, continuous assignment, continuous dashboards."""
