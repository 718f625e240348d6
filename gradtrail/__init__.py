"""Track high-school graduates through college with Spark."""

__version__ = "0.1.0"
