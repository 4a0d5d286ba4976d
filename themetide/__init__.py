"""Track capital rotation between stock-market themes with Spark."""

__version__ = "0.1.0"
