"""Column expressions that use Spark built-ins and are independent of the session time zone."""
