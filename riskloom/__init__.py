"""Credit-risk data jobs on Spark: from raw lending files to explained default probabilities."""

__version__ = "0.1.0"
