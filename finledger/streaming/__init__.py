"""Structured Streaming ingestion of landed P&L documents."""
