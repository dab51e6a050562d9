"""Who-to-follow recommendations for a live-streaming service, built on Spark DataFrames.

A *seed* is a streamer for whom a recommendation list is generated, a *candidate* is a streamer who is
eligible to appear in one, and their *overlap* is the number of active fans who follow both.
"""

__version__ = "0.1.0"
