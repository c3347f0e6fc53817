"""bidlens: reports and user profiles over mobile ad-exchange bidding logs, on Spark.

The package turns raw bidding logs into a typed event table, reports the ad funnel
(requests, bids, wins, impressions, clicks and spend) by region, carrier, network,
device, operating system, channel, app and time, and builds weighted tag profiles per
user. Every operator is a ``DataFrame -> DataFrame`` function made of Spark's built-in
expressions; the ``plans`` modules chain them into jobs over a folder of stored tables.
"""

__version__ = "0.1.0"
