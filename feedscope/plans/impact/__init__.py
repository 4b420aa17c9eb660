"""Causal impact analysis for campaigns that launched to all users at once and therefore have no control arm."""
