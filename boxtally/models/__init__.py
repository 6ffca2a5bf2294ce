"""Models trained on positions and scripts."""
