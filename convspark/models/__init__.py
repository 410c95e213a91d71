"""Model fitting on Spark: MLlib estimators under cross-fitting, cascades and a
distributed autoencoder."""
