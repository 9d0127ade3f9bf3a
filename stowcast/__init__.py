"""Weekly shipment forecasting and warehouse planning on Apache Spark."""

__version__ = "0.1.0"
