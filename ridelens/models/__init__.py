"""Estimates, fitted models and predictions.

Events are reduced on the cluster to sufficient statistics (sums, histograms or sketches), whose
size depends on the transit network and date range rather than on the data volume.
"""
