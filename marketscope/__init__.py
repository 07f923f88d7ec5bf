"""App-store market research on Spark: collect listings, measure the market, rank opportunities."""

__version__ = "0.1.0"
