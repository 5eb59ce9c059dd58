"""DuckDB reference queries for the sampling jobs that involve no randomness."""

FIRST_TRAINING_PAIRS = """
SELECT row_number() OVER (ORDER BY customer_id, product_id) AS row_no, customer_id, product_id, purchased
FROM labels_training QUALIFY row_no <= 100000
"""
