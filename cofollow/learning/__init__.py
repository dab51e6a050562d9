"""Models trained on the follow graph and logs. Each is saved, then reloaded for inference."""
