"""Sentiment classification and clustering of short posts on Spark.

The package turns labelled posts (from tables or from captured stream lines)
into hashed TF-IDF features, trains and scores naive Bayes, SGD logistic,
passive-aggressive and k-means models per micro-batch, keeps models and scores
as tables, and turns score logs into report tables.  Every step is a function
from DataFrames to DataFrames so one plan covers all batches of a table.
"""

FEATURE_WIDTH = 512
CLASSES = (0, 4)
