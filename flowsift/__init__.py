"""Train, evaluate and run network intrusion detectors on Apache Spark."""

__version__ = "0.1.0"
