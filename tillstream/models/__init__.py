"""Models trained on the event table. Feature engineering, training and scoring all run on Spark."""
