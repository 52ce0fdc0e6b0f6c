"""caixaforte: a Spark-native finance warehouse.

Raw ERP extracts land with their lineage, are cleaned and validated into a
trusted layer (type-2 history of departments, partners, accounts and
employees; typed transactions and settlements), and are published as a star
schema with daily cash balances, finance reports and a credit-risk model.
Every step is a DataFrame or Spark SQL job; nothing passes through the driver.
"""

__version__ = "0.1.0"
