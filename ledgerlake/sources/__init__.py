"""Readers and sinks: raw archive lines, typed loads, JSON files, listings, CSV."""
