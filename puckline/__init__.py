"""puckline: expected-goals analytics for ice-hockey play-by-play feeds on Spark.

The package turns landed feed documents (one nested document per archived game, one cumulative
snapshot per poll of a live game) into play and shot tables, adds shot geometry, previous-event
and power-play features, profiles the shots, fits and evaluates logistic goal models with MLlib,
and keeps live per-game xG scoreboards with Structured Streaming.

Layout:

* ``sources``   -- declared schemas, readers of the landed tables, writers of feature tables.
* ``functions`` -- column expressions (geometry, flags, clocks, rounding).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (flattening, sides, sequences,
  penalties, profiles, models, evaluation, scoreboards).
* ``plans``     -- whole jobs over the stored tables, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming jobs over landed live snapshots.
"""

__version__ = "0.1.0"
