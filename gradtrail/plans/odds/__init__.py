"""Admission odds: logistic regression of admission on GPA and ACT score, with one model per case in the case file."""
