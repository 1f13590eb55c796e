"""Jobs composed from the operators, one function per question asked of the data.

Each job takes a Spark session and the folder holding the service's tables
and returns a DataFrame. Jobs of one study share the tables written by
``halfstar.plans.study.Study``: the development and holdout split, the
train and validation split, fitted effects and tuning scores.
"""
