"""Column expressions shared by the operators. All use Spark built-ins rather than Python UDFs."""
