"""orderlake: order analytics on Spark DataFrames.

Loads order and order-line landing files into replayable raw tables, derives
staging views and three marts, checks their quality and answers revenue and
delivery questions. Every operator is a function over DataFrames.
"""

__version__ = "0.1.0"
