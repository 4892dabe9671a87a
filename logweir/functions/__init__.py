"""Column expressions for reading and rewriting JSON values. All of them run in the JVM."""
