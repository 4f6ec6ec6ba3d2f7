"""Inputs for campaigns and merchandising: weights, audiences, samples, bundles and linked accounts."""
