"""Load bank statements and client books into versioned tables and reconcile them with Apache Spark."""

__version__ = "0.1.0"
