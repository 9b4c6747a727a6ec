"""Column functions. All of them are built from Spark expressions and run on the JVM."""
