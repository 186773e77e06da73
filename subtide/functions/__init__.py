"""Column-level expression helpers that use only Spark built-in functions.

The helpers take and return Spark SQL expression strings. Each expression needs one JVM call rather
than one per operator, which keeps wide plans, such as cleaning, fast to build.
"""
