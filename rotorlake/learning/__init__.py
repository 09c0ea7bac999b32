"""Model training, selection and inference for the turbine fleet with Spark ML."""
