"""Predictive and statistical models built on payments, installs and visits."""
