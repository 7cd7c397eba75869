"""Models trained on event traffic to support rule authoring and detect producer issues."""
