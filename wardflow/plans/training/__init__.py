"""Dataset preparation, training and inference for the radiograph classifier."""
