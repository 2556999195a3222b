"""plover: applied analytics operators as Spark jobs.

The package turns the everyday data-science work of indicator dashboards,
hospital analytics, retail recommendation and forecasting, text and embedding
classification and geodata catalogues into composable ``DataFrame -> DataFrame``
operators that run on a Spark cluster.

Layout
------
``sources``    reading and writing tables (Parquet, CSV, JSON, images)
``functions``  column expressions: parsing, scalar maths, text tokens
``operators``  reusable operators (panels, ranking, survival, models, ...)
``plans``      named jobs that bind operators to concrete tables
``streaming``  incremental versions of jobs over a growing feed
"""

from plover.session import get_session, scratch_dir

__all__ = ["get_session", "scratch_dir"]
