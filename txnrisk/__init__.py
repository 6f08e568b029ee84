"""txnrisk: transaction-risk analytics on Spark.

Schema checks and audited cleaning of card and mobile-money transaction exports, exact
stratified sampling, splits and folds, temporal / amount / balance / per-account history
features, fitted scalers and encoders, class rebalancing, a rule detector, tree-ensemble and
isolation-forest detectors, ensembles, and distributed evaluation over logged scores.

Every operator is a DataFrame transformation: the work runs on the cluster, is independent of
partitioning and file order, and keeps heavy keys (one account, one run, one label) from
landing in a single task.
"""

__version__ = "0.1.0"
