"""Column expressions: no function here runs a job or moves a row."""
