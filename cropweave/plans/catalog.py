"""Registry of all predefined queries, keyed by name."""

import inspect

from cropweave.plans import (
    archive,
    crop_maps,
    imagery,
    labels,
    land_cover,
    models,
    polygons,
    streams,
    wine,
    words,
    zones,
)

_MODULES = (
    *(archive, crop_maps, imagery, labels, land_cover, models),
    *(polygons, streams, wine, words, zones),
)

QUERIES = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
