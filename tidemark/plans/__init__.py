"""Multi-step jobs with an explicit commit order, so a repeated or resumed job converges."""
