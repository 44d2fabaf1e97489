"""Complete analyses composed from the operators, as DataFrame-to-DataFrame functions."""
