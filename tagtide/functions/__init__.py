"""Column expressions for text, time and JSON. All of them run in the JVM."""
