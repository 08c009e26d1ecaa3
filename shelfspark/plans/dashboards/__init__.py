"""The tables behind the six dashboards, for any BI tool to read."""
