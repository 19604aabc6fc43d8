"""Scalar expression helpers.

Most take and return Spark SQL expression strings, which keeps long lists of column definitions readable and needs only
one Spark call per column.
"""
