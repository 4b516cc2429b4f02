"""Spark ML models. Each is trained on earlier hours only and evaluated on a holdout of the final weeks."""
