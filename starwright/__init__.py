"""starwright: a Spark-native retail dimensional warehouse.

Builds a star schema (customer, store, product, category and calendar
dimensions around one revenue fact) from the operational sales and rental
tables of a retail chain, keeps it current with incremental, late-arriving and
Type 2 loads, and checks it with key, column and balance checks.  Every job is
a DataFrame plan; nothing is computed on the Spark driver.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
