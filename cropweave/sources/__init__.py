"""Readers and writers: tables, GeoTIFF, GeoJSON, CSV, text, the scene archive and the run log."""
