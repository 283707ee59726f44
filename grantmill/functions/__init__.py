"""Column expressions for patent numbers, dates and text. All of them run in the JVM."""
