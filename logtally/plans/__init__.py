"""Reports and analyses composed from the operators, and jobs over the tables."""
