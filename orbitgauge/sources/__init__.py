"""Readers and writers for input tables, raw API responses and result stores."""
