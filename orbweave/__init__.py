"""orbweave: social-network analytics and Lloyd's k-means on Spark DataFrames.

Every public function takes and returns DataFrames built from Spark's own
expressions, so the work is planned by Catalyst and spread over the cluster.
"""

__version__ = "0.1.0"
