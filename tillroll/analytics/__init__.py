"""Analytics queries for revenue, customers, products and reviews.

Every query takes a SparkSession and a shop (or its export folder) and returns a DataFrame. In all queries,
duplicate rows count once and a purchase is an order whose status is exactly 'Completed'. Anomalous values,
such as negative amounts or a rating of 10, are included as is; detecting them is handled by
``tillroll.quality``.
"""
