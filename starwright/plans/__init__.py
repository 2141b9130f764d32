"""Jobs for the wholesaler's data warehouse. Each takes ``(spark, source)`` and returns a DataFrame.

``source`` is the staging table directory. Jobs that write tables also take ``output``, the directory
of their :class:`~starwright.sources.store.Store`, which defaults to a new scratch directory.
If a job can be expressed in SQL, the equivalent query is stored next to it in ``<job name>.sql``.
"""
