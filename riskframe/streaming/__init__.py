"""Structured Streaming loaders for parcel-scan drop folders."""
