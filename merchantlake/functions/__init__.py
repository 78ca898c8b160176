"""Column-level helpers: all return Spark Column expressions (JVM-side, codegen)."""
