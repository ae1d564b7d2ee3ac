"""Order analytics on PySpark: load, price, validate and report on the orders of a mail-order business."""

__version__ = "0.1.0"
