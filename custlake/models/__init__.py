"""Model training and inference on Spark, using order history and support tickets."""
