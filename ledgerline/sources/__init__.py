"""Readers for the landing folder listing, the decoded feed and the warehouse inputs."""
