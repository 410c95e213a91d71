"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the click tables of
that folder and returns a DataFrame; parameters have the defaults of the
standard pipeline."""
