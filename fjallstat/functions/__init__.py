"""Column expressions shared by the jobs; all evaluate inside the JVM."""
