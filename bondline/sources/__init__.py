"""Readers for the plant tables, the tag catalogue dimension and the versioned table store."""
