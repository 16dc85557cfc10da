"""Column expressions that use only Spark built-ins and run entirely in the JVM."""
