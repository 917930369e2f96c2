SELECT * FROM machine_learning_curated
