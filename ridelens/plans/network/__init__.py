"""Graph analysis of the network's stops and routes."""
