"""Models trained on event data. All of them are deterministic."""
