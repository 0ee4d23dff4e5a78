"""Duecast: predict which overdue loans will cure without a collections call, using Apache Spark."""

__version__ = "0.1.0"
