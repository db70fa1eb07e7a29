"""Column expressions shared by the jobs. Each returns a ``Column`` built from Spark built-ins."""
