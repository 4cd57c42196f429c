"""Native column expressions that take and return columns and are evaluated in the JVM."""
