"""Economy operators: stock, construction, barter, achievements, debt and round closing."""
