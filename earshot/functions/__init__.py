"""Column expressions: text cleaning, strict parsing and JSON access. All run inside the JVM."""
