"""tickbook: concentrated-liquidity pool analytics on Spark.

Decodes Orca Whirlpool and Raydium CLMM accounts, assembles hourly
snapshots, and builds the staging, silver and gold models (liquidity
curves, token balances, pool metadata) as DataFrame and Structured
Streaming jobs.
"""

__version__ = "0.1.0"
