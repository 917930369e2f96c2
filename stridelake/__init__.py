"""A consent-aware PySpark data lake for customer records, phone motion and trainer readings."""

__version__ = "0.1.0"
