"""Recurring loads and monitors driven by Structured Streaming."""
