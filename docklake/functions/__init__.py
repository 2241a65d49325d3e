"""Column expressions for time, file names, numbers and geometry. All of them run in the JVM."""
