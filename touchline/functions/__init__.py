"""Scalar expression helpers. Each takes Spark SQL expression strings and returns one.

SQL strings compose like ``Column`` objects and compile to the same native code, but need one JVM call
per expression instead of one per operator, which keeps wide plans fast to build.
"""
