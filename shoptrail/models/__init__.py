"""Personalisation models. Each is trained, evaluated and saved, then reloaded for inference."""

# Train/test split date: models are trained on earlier data and evaluated on data from this date onward.
HOLDOUT_START = "2023-06-26"
