"""Load published property sales into a validated star schema and analyse them with Spark."""

__version__ = "0.1.0"
