"""Column expressions. All except the JSON parser run in the JVM."""
