"""Column expressions evaluated inside the JVM (no Python workers)."""
