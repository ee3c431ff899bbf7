"""Column-expression helpers shared by the operators; all are Spark built-ins."""
