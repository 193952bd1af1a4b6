"""Readers and writers for the credit tables and the parcel-scan drop folders."""
