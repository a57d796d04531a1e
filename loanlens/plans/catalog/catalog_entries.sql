SELECT * FROM catalog_columns JOIN catalog_datasets USING (dataset_id)
