"""estatekit: real-estate listing ETL and analytics as Spark DataFrame jobs.

The package cleans a wide listing feed, splits it into four typed tables
(properties, homeowner-association dues, renovation estimates and
valuations), checks keys and referential integrity, publishes loads
atomically, and answers market, valuation and renovation questions.
"""

__all__ = ["schemas", "session"]
