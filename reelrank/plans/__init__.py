"""Whole jobs composed from the operators: reports, file jobs and stores."""
