"""Structured Streaming refresh of the live market snapshot."""
