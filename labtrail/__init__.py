"""labtrail: a Spark-native lakehouse for hospital laboratory results.

Raw CSV feeds land in Bronze, are typed and deduplicated into Silver, checked
by a quality gate, and turned into Gold dimensions, a turnaround fact and
summaries that load into a warehouse star schema.  Every step is a function
from DataFrame to DataFrame built on Spark's own operators, so the same code
runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
