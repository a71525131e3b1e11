"""matchlake: a Spark-native analytics engine for cricket match data.

It lands raw match and API documents, validates and flattens them into typed
silver tables, builds a gold star schema with checks, computes point-in-time
features that use only earlier matches, and trains, calibrates, scores and
evaluates win-probability models. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
