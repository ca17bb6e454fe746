"""End-to-end jobs composed from the operators: the daily screen and the research run."""
