"""Model inputs: imputation values, the imputed feature matrix, and training samples."""
