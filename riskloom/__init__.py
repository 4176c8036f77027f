"""riskloom: lending and payments risk analytics on Spark.

Weight-of-evidence scorecards, default and loss-severity models, IFRS 9 expected
credit loss, model validation and drift monitoring, transaction and application
fraud scoring and fraud-ring detection, written as DataFrame operators that run
unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
