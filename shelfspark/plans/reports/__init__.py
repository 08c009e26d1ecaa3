"""Business reports and the jobs that publish them as tables."""
