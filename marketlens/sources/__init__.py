"""Table declarations and readers for the staged inputs."""
