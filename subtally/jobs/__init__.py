"""Entry points that run the calculations and publish their results to an output folder."""
