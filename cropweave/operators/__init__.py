"""Reusable DataFrame transformations for tiles and polygons."""
