"""Column expressions used across the pipeline; all run inside the JVM."""
