"""Models trained on data in the lake.

Features are Spark expressions and models are fitted with MLlib. Trained models are saved under ``models/`` as
plain JSON and Parquet and applied as Spark expressions, so scoring needs no Python workers.
"""
