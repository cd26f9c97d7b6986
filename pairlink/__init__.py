"""pairlink: supervised record linkage on Spark.

Clean and pool candidate record pairs, draw repeatable class-balanced training
samples, fit logistic link classifiers, score pairs at scale and report confusion
counts, precision, recall, F1, ROC and precision-recall curves, all as DataFrame jobs.
"""

__version__ = "0.1.0"
