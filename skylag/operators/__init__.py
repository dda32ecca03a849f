"""DataFrame operators over the flight table and the logs of the dashboard."""
