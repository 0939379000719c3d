"""Structured Streaming form of the ingestion job."""
