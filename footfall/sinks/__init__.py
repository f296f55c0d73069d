"""Sinks for writing results to output folders, keyed stores and message topics."""
