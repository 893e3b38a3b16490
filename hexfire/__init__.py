"""hexfire: fire, deforestation and protected-area risk on the H3 grid, as Spark jobs.

Subpackages: ``functions`` (grid, geometry and score functions), ``operators``
(distributed fills, joins, gold logic, components, segments), ``sources`` (tables,
monthly CSV files, zipped shapefiles, file fetching), ``plans`` (the queries),
``streaming`` (Structured Streaming jobs); ``catalog`` holds the write modes.
"""

__version__ = "0.1.0"
