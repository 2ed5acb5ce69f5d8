"""Column expressions for parsing, keys, date arithmetic and claim rules. All run natively in the JVM."""
