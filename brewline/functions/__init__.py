"""Column expressions that run in the JVM, perform no I/O and never read the system clock.

For value arguments, a string is treated as a column name and any other Python value as a literal.
"""
