"""Column-level building blocks shared by the operators; all are built-in Spark expressions."""
