"""Sales and inventory marts for a pharmaceutical principal's distributor feeds.

The package cleans the sales and stock exports of two distributors, stacks
them into a keyed sales mart and stock mart, and computes the metrics a
commercial dashboard shows. Everything runs as Spark DataFrame plans.
"""

__version__ = "0.1.0"
