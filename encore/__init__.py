"""encore: Spark-native ETL and analytics for a music-streaming service.

Raw song metadata and activity logs become star-schema tables, query-specific
lookup tables, incremental loads and listening analytics.  Everything is
expressed with DataFrames so that Catalyst plans the work and it scales out.
"""

__version__ = "0.1.0"
