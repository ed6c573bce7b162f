"""Column expressions composed from built-in Spark functions and evaluated in the JVM."""
