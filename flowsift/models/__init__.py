"""Neural network and random forest models: training on Spark and inference on DataFrames."""
