"""Jobs that run a single step of the refresh over the full input.

Use them to inspect a step's input and output when debugging a report figure. They call the same functions as the
refresh.
"""
