"""A Spark warehouse for retail delivery orders: loader, marts, checks, reports, streams and models."""

__version__ = "0.1.0"
