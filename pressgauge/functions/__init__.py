"""Column expressions for text, timestamps, mentions and markup. All run natively in the JVM."""
