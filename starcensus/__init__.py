"""Build, publish and analyse a catalog of starred code repositories with Apache Spark."""

__version__ = "0.1.0"
