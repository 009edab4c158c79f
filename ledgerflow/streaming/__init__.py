"""Structured Streaming jobs: router, receiver, monitors, stateful admission."""
