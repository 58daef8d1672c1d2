"""Model training, persistence and scoring.

Trained models are standard MLlib ``PipelineModel`` objects. The stored release is a pair of models
persisted as plain tables.
"""
