"""Operators: DataFrame -> DataFrame functions over keyed records and changelog tables."""
