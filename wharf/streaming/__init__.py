"""Structured Streaming and incremental-refresh jobs."""
