"""Credit risk analytics and stress testing for mortgage portfolios on Apache Spark."""

__version__ = "0.1.0"
