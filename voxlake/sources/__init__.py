"""Readers for the service's raw inputs."""
