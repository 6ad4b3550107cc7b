"""pulseboard: product analytics on Spark DataFrames.

Cohort retention, purchase behaviour and RFM segmentation over shop exports; experiment analysis (Welch and
rank-sum tests, smoothed, bucketed and linearized ratio metrics, resampled A/A checks, Poisson bootstrap) over
feed event logs; daily KPI reports; and rolling-IQR anomaly alerts in batch and Structured Streaming.

Every analysis is a function from DataFrames to a DataFrame. Nothing is collected to the driver except
bounded scalars, so the same plans run on a laptop session and on a cluster.
"""

__all__ = ["session"]
