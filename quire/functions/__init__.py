"""Column -> Column building blocks, all built-in Spark expressions.

Keeping these JVM-side means they run inside whole-stage code generation and
never cross into Python.
"""
