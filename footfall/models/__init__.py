"""Models trained on the shop's events. The most recent events are held out for evaluation."""
