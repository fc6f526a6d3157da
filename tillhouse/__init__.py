"""Transform dirty point-of-sale files into a star schema and reports with Spark."""

__version__ = "0.1.0"
