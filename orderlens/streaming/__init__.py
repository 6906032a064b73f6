"""Structured Streaming jobs that keep reports and the order table current."""
