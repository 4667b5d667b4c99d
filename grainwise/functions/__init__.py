"""Column expressions for money, dates, text and strict casts. All of them run inside the JVM."""
