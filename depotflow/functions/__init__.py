"""Column expressions for timestamps, numbers and JSON. All run in the JVM."""
