"""Column expressions: value parsing, date arithmetic, history features, metrics and statuses.

Building a large expression takes hundreds of calls into the JVM. Columns are immutable, so
operators cache the expressions that every job and streaming micro-batch would otherwise rebuild.
"""
