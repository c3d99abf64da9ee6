"""Streaming versions of the reports and of the structured log table."""
