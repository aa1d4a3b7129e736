"""Incremental staging: claim rows processed as they arrive."""
