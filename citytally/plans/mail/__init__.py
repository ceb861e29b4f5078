"""Analysis of email communication between staff."""
