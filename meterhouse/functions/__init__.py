"""Column expressions. All use Spark built-in functions, so they run inside the JVM.

Building a column takes about a dozen Py4J calls per operator. Columns are immutable, so expressions used by
every load are memoized with ``functools.cache``, both here and in ``operators``.
"""
