"""finledger: a Spark-native profit-and-loss ledger.

It flattens nested P&L exports into ledger lines, normalises and categorises the
accounts, maintains a star schema with reject and audit tables, and computes
profit, margins, growth, rankings and dashboard datasets as DataFrame operators
with exact decimal arithmetic.
"""

__version__ = "0.1.0"
