"""Column rules: each takes and returns a ``Column`` and runs inside Spark's generated code."""
