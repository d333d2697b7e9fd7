"""Jobs that apply the operators to the regional reporting and sales database tables."""
