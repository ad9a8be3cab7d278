"""Order, parcel and delivery analytics on Spark.

Purchase orders arrive as raw JSON messages. The library decodes them,
joins their lines to the item catalogue, sums each parcel's volume, weight
and cost, numbers parcels with tracking numbers, takes in carrier replies
and delivery statuses, and keeps a per-order reporting table current. The
same DataFrame operators serve batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"
