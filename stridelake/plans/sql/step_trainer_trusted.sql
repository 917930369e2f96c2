SELECT * FROM step_trainer_trusted
