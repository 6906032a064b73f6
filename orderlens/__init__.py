"""orderlens: order-data analytics on Spark.

From the tables of an order-entry database (orders, order lines, products,
categories, suppliers, shippers, employees, customers and a shipment change
feed) it builds a reporting model and computes sales and profitability
reports, delivery scorecards, inventory health, statistical profiles, RFM
customer segments and market-basket association rules, each as a
DataFrame function that Spark plans and runs at scale.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
