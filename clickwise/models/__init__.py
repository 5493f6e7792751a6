"""Neural click models: data-parallel training, tuning, scoring and local explanations."""
