"""County unemployment models. All are fitted on the full dataset using sums aggregated in Spark."""
