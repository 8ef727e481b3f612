"""Column-level helpers built from Spark SQL functions (all JVM-side)."""
