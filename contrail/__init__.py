"""contrail: flight-operations analytics on Spark.

Lands raw flight feeds, checks and cleans them, maintains a star schema with
incremental loads and versioned carriers, computes punctuality, route and
cancellation marts, reconciles layers, and trains and applies a
departure-delay classifier. Every step is a DataFrame transformation that
Spark plans and runs distributed.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
