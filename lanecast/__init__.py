"""Late-delivery risk, demand forecasts and inventory decisions for a marketplace, on Spark."""

__version__ = "0.3.0"
