"""Readers for the feed and reference tables, stream sources and sinks."""
