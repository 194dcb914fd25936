"""reelkit: PySpark jobs for a video streaming platform's data and models.

Ingestion and cleaning of raw platform tables, activity and catalog
analytics, feature preparation, model training, evaluation and scoring, text
mining of reviews, approximate sketches and streaming jobs, all expressed as
Spark DataFrame plans and MLlib pipelines.
"""

__version__ = "0.1.0"
