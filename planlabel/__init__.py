"""Label drug-plan restriction codes, train classifiers and score new codes with Apache Spark."""

__version__ = "0.1.0"
