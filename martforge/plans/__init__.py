"""The marketplace warehouse: staging, intermediate models, dimensions, facts, marts,
views, metrics, analyses, merchant history and the check suite."""
