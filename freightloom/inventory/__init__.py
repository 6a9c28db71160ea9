"""Stock positions, stock history and reconciliation with orders.

Windows are partitioned by product only after the data is reduced to one row per product and day,
so partition size is bounded by the date range rather than by a product's order volume.
"""
