"""Column expressions shared across jobs. All use Spark built-ins rather than Python UDFs."""
