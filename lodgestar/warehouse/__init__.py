"""Transformations and loads for the star schema's eight dimensions and five fact tables."""
