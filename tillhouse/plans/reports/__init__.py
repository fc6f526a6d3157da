"""Business reports. Report functions expect clean sales already filtered to the reporting period."""
